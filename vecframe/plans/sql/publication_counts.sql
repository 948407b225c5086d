SELECT publication, count(*) AS article_count, sum(claps) AS claps_total FROM articles GROUP BY publication
