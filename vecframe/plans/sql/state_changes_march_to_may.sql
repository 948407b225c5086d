WITH s1 AS (
  SELECT * FROM article_changes WHERE op IN ('insert', 'delete') AND ts <= 1772323200000000
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY ts DESC, seq DESC) = 1),
s2 AS (
  SELECT * FROM article_changes WHERE op IN ('insert', 'delete') AND ts <= 1777593600000000
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY ts DESC, seq DESC) = 1),
a AS (SELECT article_id, payload FROM s1 WHERE op = 'insert'),
b AS (SELECT article_id, payload FROM s2 WHERE op = 'insert')
SELECT coalesce(a.article_id, b.article_id) AS article_id,
       CASE WHEN a.article_id IS NULL THEN 'added' WHEN b.article_id IS NULL THEN 'removed' ELSE 'modified' END AS change_kind,
       a.payload AS payload_before, b.payload AS payload_after
FROM a FULL OUTER JOIN b ON a.article_id = b.article_id
WHERE a.article_id IS NULL OR b.article_id IS NULL OR a.payload IS DISTINCT FROM b.payload
