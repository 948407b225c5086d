WITH r AS (SELECT id, claps, row_number() OVER (ORDER BY id) - 1 AS r, count(*) OVER () AS m FROM articles),
s AS (SELECT id, claps, CAST(CASE WHEN m >= 16 THEN least(r // (m // 16), 15) ELSE r END AS INTEGER) AS split_id FROM r)
SELECT split_id, min(id) AS start_key, max(id) AS end_key, count(*) AS row_count, sum(claps) AS claps_total
FROM s GROUP BY split_id
