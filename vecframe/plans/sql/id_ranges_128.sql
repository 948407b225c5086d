WITH r AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS r, count(*) OVER () AS m FROM articles),
s AS (SELECT id, CAST(CASE WHEN m >= 128 THEN least(r // (m // 128), 127) ELSE r END AS INTEGER) AS split_id FROM r)
SELECT split_id, min(id) AS start_key, max(id) AS end_key, count(*) AS row_count FROM s GROUP BY split_id
