WITH r AS (SELECT entity_id, ext_key, CASE
    WHEN entity_id IS NULL THEN 'null_key'
    WHEN coalesce(len(embedding) <> 16, true) OR coalesce(octet_length(code_bits) <> 16, true)
         OR coalesce(octet_length(embedding_f16) <> 32, true) THEN 'bad_dim'
    WHEN coalesce(length(label) > 128, false) THEN 'too_long'
    WHEN tier NOT BETWEEN -128 AND 127 OR level NOT BETWEEN -32768 AND 32767 THEN 'out_of_range'
    WHEN coalesce(list_bool_or(list_transform(embedding, lambda x: isnan(x) OR isinf(x))), false) THEN 'non_finite'
  END AS reason FROM mixed_entities)
SELECT entity_id, ext_key, reason IS NULL AS accepted, reason FROM r
