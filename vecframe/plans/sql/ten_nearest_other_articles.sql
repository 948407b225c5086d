WITH s AS (SELECT a.id, b.id AS neighbor_id, list_sum(list_transform(list_zip(a.title_vector, b.title_vector), lambda p: (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)) * (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)))) AS score
      FROM articles a JOIN articles b ON a.id <> b.id)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY score, neighbor_id) AS INTEGER) AS rank, neighbor_id, score
FROM s QUALIFY rank <= 10
