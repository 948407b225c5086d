WITH ok AS (SELECT * FROM mixed_entities WHERE entity_id IS NOT NULL AND len(embedding) = 16 AND octet_length(code_bits) = 16
         AND octet_length(embedding_f16) = 32 AND coalesce(length(label), 0) <= 128 AND tier BETWEEN -128 AND 127
         AND level BETWEEN -32768 AND 32767
         AND NOT coalesce(list_bool_or(list_transform(embedding, lambda x: isnan(x) OR isinf(x))), false)),
r AS (SELECT DISTINCT entity_id, src_system, code_bits FROM ok WHERE src_system IN ('crm', 'erp')),
e AS (SELECT entity_id, src_system, CAST(code_bits AS BIT) AS code FROM r QUALIFY count(*) OVER (PARTITION BY entity_id) = 1),
s AS (SELECT a.entity_id AS crm_id, b.entity_id AS erp_id,
             CASE WHEN bit_count(a.code | b.code) = 0 THEN 0.0::DOUBLE ELSE 1 - bit_count(a.code & b.code)::DOUBLE / bit_count(a.code | b.code) END AS tanimoto
      FROM e a JOIN e b ON a.src_system = 'crm' AND b.src_system = 'erp')
SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY crm_id ORDER BY tanimoto, erp_id) = 1
                    AND row_number() OVER (PARTITION BY erp_id ORDER BY tanimoto, crm_id) = 1
