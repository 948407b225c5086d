WITH q AS (SELECT r.request_id, r.top_k, r.publication, coalesce(r.query_vector, a.title_vector) AS v
      FROM search_requests r LEFT JOIN articles a ON a.id = r.ref_id),
qs AS (SELECT * FROM q WHERE len(v) = 768),
s AS (SELECT qs.request_id, qs.top_k, a.id, list_sum(list_transform(list_zip(qs.v, a.title_vector), lambda p: (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)) * (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)))) AS score FROM qs JOIN articles a ON len(a.title_vector) = 768 AND qs.publication IS NOT NULL AND a.publication = qs.publication)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY score ASC, id) AS INTEGER) AS rank, id, score
FROM s QUALIFY rank <= top_k
