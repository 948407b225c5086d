WITH s AS (SELECT a.id, b.publication, list_sum(list_transform(list_zip(a.title_vector, b.title_vector), lambda p: (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)) * (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)))) AS score, b.id AS near
      FROM articles a JOIN articles b ON a.publication IS NULL AND b.publication IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY score, near) AS place FROM s QUALIFY place <= 10),
v AS (SELECT id, publication, count(*) AS votes, min(place) AS first, sum(count(*)) OVER (PARTITION BY id) AS neighbours
      FROM n GROUP BY id, publication QUALIFY row_number() OVER (PARTITION BY id ORDER BY votes DESC, first) = 1)
SELECT a.id, v.publication AS suggested_publication, CAST(coalesce(v.votes, 0) AS INTEGER) AS votes,
       CAST(coalesce(v.neighbours, 0) AS INTEGER) AS neighbours
FROM articles a LEFT JOIN v USING (id) WHERE a.publication IS NULL
