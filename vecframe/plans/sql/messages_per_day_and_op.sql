SELECT CAST(make_timestamp(ts) AS DATE) AS day, op, count(DISTINCT seq) AS messages, count(DISTINCT article_id) AS articles
FROM article_changes GROUP BY ALL
