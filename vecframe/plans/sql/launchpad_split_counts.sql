WITH f AS (SELECT id FROM articles WHERE publication = 'The Launchpad'),
r AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS r, count(*) OVER () AS m FROM f),
s AS (SELECT id, CAST(CASE WHEN m >= 3 THEN least(r // (m // 3), 2) ELSE r END AS INTEGER) AS split_id FROM r)
SELECT split_id, min(id) AS start_id, max(id) AS end_id, count(*) AS row_count FROM s GROUP BY split_id
