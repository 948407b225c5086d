WITH j AS (SELECT entity_id, ext_key, CASE WHEN json_valid(attrs) THEN attrs END AS a FROM mixed_entities),
t AS (SELECT entity_id, ext_key,
  CASE WHEN json_type(a, '$.color') = 'VARCHAR' THEN json_extract_string(a, '$.color') END AS color,
  CASE WHEN json_type(a, '$.size') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(a, '$.size') AS BIGINT) END AS size,
  CASE WHEN json_type(a, '$.dims.w') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(a, '$.dims.w') AS DOUBLE) END AS width
  FROM j)
SELECT * FROM t WHERE color = 'red' AND size >= 10
