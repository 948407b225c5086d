WITH w AS (
  SELECT * FROM article_changes WHERE op IN ('insert', 'delete') AND ts <= 1777593600000000
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY ts DESC, seq DESC) = 1)
SELECT article_id, ts, seq, payload FROM w WHERE op = 'insert'
