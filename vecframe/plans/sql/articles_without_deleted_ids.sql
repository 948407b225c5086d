SELECT * FROM articles a
WHERE NOT EXISTS (SELECT 1 FROM article_changes c WHERE c.op = 'delete' AND c.article_id = a.id)
