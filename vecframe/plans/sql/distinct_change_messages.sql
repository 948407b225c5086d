SELECT DISTINCT article_id, ts, seq, op, payload FROM article_changes
