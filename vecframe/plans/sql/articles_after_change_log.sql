WITH w AS (
  SELECT article_id AS id, op, payload FROM article_changes WHERE op IN ('insert', 'delete')
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY ts DESC, seq DESC) = 1),
p AS (SELECT id, op, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS j FROM w)
SELECT id, title, title_vector, link, reading_time, publication, claps, responses FROM articles
WHERE id NOT IN (SELECT id FROM w)
UNION ALL
SELECT p.id,
  CASE WHEN json_type(j, '$.title') = 'VARCHAR' THEN json_extract_string(j, '$.title') END,
  a.title_vector,
  CASE WHEN json_type(j, '$.link') = 'VARCHAR' THEN json_extract_string(j, '$.link') END,
  CASE WHEN json_type(j, '$.reading_time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.reading_time') AS BIGINT) END,
  CASE WHEN json_type(j, '$.publication') = 'VARCHAR' THEN json_extract_string(j, '$.publication') END,
  CASE WHEN json_type(j, '$.claps') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.claps') AS BIGINT) END,
  CASE WHEN json_type(j, '$.responses') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.responses') AS BIGINT) END
FROM p LEFT JOIN articles a ON a.id = p.id WHERE p.op = 'insert'
