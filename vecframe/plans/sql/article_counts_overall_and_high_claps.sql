SELECT count(*) AS row_count, count(*) FILTER (WHERE claps >= 10000) AS filtered_count FROM articles
