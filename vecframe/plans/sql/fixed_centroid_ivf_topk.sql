WITH q AS (SELECT r.request_id, r.top_k, r.publication, coalesce(r.query_vector, a.title_vector) AS v
      FROM search_requests r LEFT JOIN articles a ON a.id = r.ref_id),
qs AS (SELECT * FROM q WHERE len(v) = 768),
c AS (SELECT CAST(row_number() OVER (ORDER BY id) - 1 AS INTEGER) AS list_id, title_vector AS cv
      FROM articles QUALIFY list_id < 2048),
lists AS (SELECT a.id, c.list_id, a.title_vector FROM articles a, c
          QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY list_sum(list_transform(list_zip(a.title_vector, c.cv), lambda p: (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)) * (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)))), c.list_id) = 1),
probes AS (SELECT qs.request_id, c.list_id FROM qs, c
           QUALIFY row_number() OVER (PARTITION BY qs.request_id ORDER BY list_sum(list_transform(list_zip(qs.v, c.cv), lambda p: (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)) * (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)))), c.list_id) <= 16),
s AS (SELECT qs.request_id, qs.top_k, l.id, list_sum(list_transform(list_zip(qs.v, l.title_vector), lambda p: (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)) * (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)))) AS score
      FROM qs JOIN probes p ON p.request_id = qs.request_id JOIN lists l ON l.list_id = p.list_id)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY score, id) AS INTEGER) AS rank, id, score
FROM s QUALIFY rank <= top_k
