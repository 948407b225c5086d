WITH k AS (SELECT DISTINCT ext_key FROM mixed_entities WHERE ext_key IS NOT NULL),
r AS (SELECT ext_key, row_number() OVER (ORDER BY ext_key) - 1 AS r, count(*) OVER () AS m FROM k),
s AS (SELECT ext_key, CAST(CASE WHEN m >= 8 THEN least(r // (m // 8), 7) ELSE r END AS INTEGER) AS split_id FROM r)
SELECT split_id, min(ext_key) AS start_key, max(ext_key) AS end_key, count(*) AS key_count
FROM s GROUP BY split_id
