WITH q AS (SELECT r.request_id, r.top_k, epoch_us(r.asked_at) AS asked, coalesce(r.query_vector, a.title_vector) AS v
      FROM search_requests r LEFT JOIN articles a ON a.id = r.ref_id),
log AS (SELECT DISTINCT article_id, ts, seq, op FROM article_changes WHERE op IN ('insert', 'delete')),
deleted AS (SELECT q.request_id, l.article_id AS id FROM q JOIN log l ON l.ts <= q.asked
      GROUP BY q.request_id, l.article_id HAVING arg_max(l.op, (l.ts, l.seq)) = 'delete'),
s AS (SELECT q.request_id, q.top_k, a.id, list_sum(list_transform(list_zip(q.v, a.title_vector), lambda p: (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)) * (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)))) AS score
      FROM q JOIN articles a ON len(a.title_vector) = 768 ANTI JOIN deleted d ON d.request_id = q.request_id AND d.id = a.id
      WHERE len(q.v) = 768)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY score, id) AS INTEGER) AS rank, id, score
FROM s QUALIFY rank <= top_k
