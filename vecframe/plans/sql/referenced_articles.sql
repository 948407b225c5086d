SELECT id, title, publication, claps, title_vector FROM articles
WHERE id IN (SELECT ref_id FROM search_requests WHERE ref_id IS NOT NULL)
