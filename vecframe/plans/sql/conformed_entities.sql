SELECT entity_id, ext_key, is_active, tier, level, quota, views, score, weight, label, tags, attrs,
       code_bits, CAST(embedding AS DOUBLE[]) AS embedding, embedding_f16 FROM mixed_entities
