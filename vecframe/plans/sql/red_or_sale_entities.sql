SELECT entity_id, ext_key, tags,
       coalesce(list_contains(tags, 'red'), false) AND coalesce(list_contains(tags, 'sale'), false) AS all_match
FROM mixed_entities WHERE coalesce(list_contains(tags, 'red'), false) OR coalesce(list_contains(tags, 'sale'), false)
