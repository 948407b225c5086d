WITH r AS (SELECT request_id, query_vector AS v FROM search_requests WHERE len(query_vector) = 768)
SELECT a.request_id AS left_id, b.request_id AS right_id, list_sum(list_transform(list_zip(a.v, b.v), lambda p: (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)) * (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)))) AS l2,
       list_sum(list_transform(list_zip(a.v, b.v), lambda p: CAST(p[1] AS DOUBLE) * CAST(p[2] AS DOUBLE))) AS ip
FROM r a JOIN r b ON a.request_id < b.request_id
