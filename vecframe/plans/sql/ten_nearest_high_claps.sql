WITH qv AS (SELECT title_vector AS v FROM articles WHERE id = 1700000000000001000),
s AS (SELECT a.id, list_sum(list_transform(list_zip(qv.v, a.title_vector), lambda p: (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)) * (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)))) AS score, a.title, a.publication
      FROM articles a, qv WHERE a.claps >= 5005)
SELECT CAST(row_number() OVER (ORDER BY score, id) AS INTEGER) AS rank, id, score, title, publication
FROM s QUALIFY rank <= 10
