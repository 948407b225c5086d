WITH nz AS (SELECT id, title_vector FROM articles WHERE list_bool_or(list_transform(title_vector, lambda x: x <> 0))),
s AS (SELECT a.id AS id_a, b.id AS id_b, list_sum(list_transform(list_zip(a.title_vector, b.title_vector), lambda p: (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)) * (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)))) AS score
      FROM nz a JOIN nz b ON a.id < b.id)
SELECT id_a, id_b, score FROM s WHERE score <= 0.05
