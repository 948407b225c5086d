SELECT id, title FROM articles WHERE id >= 0
