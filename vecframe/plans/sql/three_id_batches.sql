WITH f AS (SELECT id, reading_time, publication, claps FROM articles WHERE id >= 0),
r AS (SELECT *, row_number() OVER (ORDER BY id) - 1 AS r, count(*) OVER () AS m FROM f)
SELECT CAST(CASE WHEN m >= 3 THEN least(r // (m // 3), 2) ELSE r END AS INTEGER) AS batch,
       id, reading_time, publication, claps FROM r
