WITH q AS (SELECT r.request_id, r.top_k, r.publication, coalesce(r.query_vector, a.title_vector) AS v
      FROM search_requests r LEFT JOIN articles a ON a.id = r.ref_id),
qs AS (SELECT * FROM q WHERE len(v) = 768),
c AS (SELECT CAST(row_number() OVER (ORDER BY id) - 1 AS INTEGER) AS list_id, title_vector AS cv
      FROM articles QUALIFY list_id < 2048),
nl AS (SELECT count(*) AS n FROM c),
lists AS (SELECT a.id, c.list_id, a.title_vector FROM articles a, c
          QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY list_sum(list_transform(list_zip(a.title_vector, c.cv), lambda p: (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)) * (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)))), c.list_id) = 1),
probes AS (SELECT qs.request_id, c.list_id,
                  row_number() OVER (PARTITION BY qs.request_id ORDER BY list_sum(list_transform(list_zip(qs.v, c.cv), lambda p: (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)) * (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)))), c.list_id) - 1 AS pr
           FROM qs, c),
settings AS (SELECT unnest([1, 4, 16, 64]) AS nprobe),
exact AS (SELECT qs.request_id, a.id FROM qs, articles a
          QUALIFY row_number() OVER (PARTITION BY qs.request_id ORDER BY list_sum(list_transform(list_zip(qs.v, a.title_vector), lambda p: (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)) * (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)))), a.id) <= 10),
cand AS (SELECT st.nprobe, qs.request_id, l.id, list_sum(list_transform(list_zip(qs.v, l.title_vector), lambda p: (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)) * (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)))) AS score
         FROM settings st, nl, qs JOIN probes p ON p.request_id = qs.request_id JOIN lists l ON l.list_id = p.list_id
         WHERE p.pr < least(st.nprobe, nl.n)),
ivf AS (SELECT nprobe, request_id, id FROM cand
        QUALIFY row_number() OVER (PARTITION BY nprobe, request_id ORDER BY score, id) <= 10),
per AS (SELECT st.nprobe, e.request_id,
               count(i.id) * 1.0 / count(*) AS r
        FROM settings st, exact e LEFT JOIN ivf i ON i.request_id = e.request_id AND i.id = e.id AND i.nprobe = st.nprobe
        GROUP BY st.nprobe, e.request_id)
SELECT CAST(nprobe AS INTEGER) AS nprobe, count(*) AS requests, avg(r) AS mean_recall FROM per GROUP BY nprobe
