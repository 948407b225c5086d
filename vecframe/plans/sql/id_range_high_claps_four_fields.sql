SELECT id, reading_time, publication, claps FROM articles
WHERE id BETWEEN 1700000000000000000 AND 1700000002147483648 AND claps >= 10000
