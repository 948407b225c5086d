WITH w AS (
  SELECT article_id AS id, op FROM article_changes WHERE op IN ('insert', 'delete')
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY ts DESC, seq DESC) = 1),
c AS (SELECT id FROM articles WHERE id NOT IN (SELECT id FROM w) UNION ALL SELECT id FROM w WHERE op = 'insert')
SELECT count(*) AS total_rows, count(*) FILTER (WHERE id IN (SELECT id FROM articles)) AS indexed_rows,
       count(*) - count(*) FILTER (WHERE id IN (SELECT id FROM articles)) AS pending_rows FROM c
