WITH ok AS (SELECT * FROM mixed_entities WHERE entity_id IS NOT NULL AND len(embedding) = 16 AND octet_length(code_bits) = 16
         AND octet_length(embedding_f16) = 32 AND coalesce(length(label), 0) <= 128 AND tier BETWEEN -128 AND 127
         AND level BETWEEN -32768 AND 32767
         AND NOT coalesce(list_bool_or(list_transform(embedding, lambda x: isnan(x) OR isinf(x))), false)),
r AS (SELECT DISTINCT ext_key, is_active, label, embedding FROM ok WHERE ext_key IS NOT NULL),
e AS (SELECT * FROM r QUALIFY count(*) OVER (PARTITION BY ext_key) = 1),
s AS (SELECT a.ext_key, b.ext_key AS neighbor_key, b.label AS neighbor_label, list_sum(list_transform(list_zip(a.embedding, b.embedding), lambda p: (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)) * (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)))) AS score
      FROM e a JOIN e b ON a.ext_key <> b.ext_key AND b.is_active)
SELECT ext_key, CAST(row_number() OVER (PARTITION BY ext_key ORDER BY score, neighbor_key) AS INTEGER) AS rank, neighbor_key, score, neighbor_label
FROM s QUALIFY rank <= 10
