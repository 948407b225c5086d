SELECT entity_id, ext_key, coalesce(is_active, false) AS is_active, coalesce(quota, 0) AS quota,
       coalesce(weight, 0.0) AS weight, coalesce(label, '') AS label FROM mixed_entities
