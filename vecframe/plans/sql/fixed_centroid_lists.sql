WITH c AS (SELECT CAST(row_number() OVER (ORDER BY id) - 1 AS INTEGER) AS list_id, title_vector AS cv
           FROM articles QUALIFY list_id < 2048),
s AS (SELECT a.id, c.list_id, list_sum(list_transform(list_zip(a.title_vector, c.cv), lambda p: (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)) * (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)))) AS score FROM articles a, c)
SELECT id, list_id, score FROM s QUALIFY row_number() OVER (PARTITION BY id ORDER BY score, list_id) = 1
