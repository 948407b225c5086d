SELECT entity_id, ext_key,
  '{' || concat_ws(',',
     CASE WHEN src_system IS NOT NULL THEN '"src_system":' || to_json(src_system) END,
     CASE WHEN ingest_note IS NOT NULL THEN '"ingest_note":' || to_json(ingest_note) END) || '}' AS meta
FROM mixed_entities
