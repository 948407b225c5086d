SELECT id, title, CAST(title_vector AS DOUBLE[]) AS title_vector, link, reading_time, publication, claps, responses
FROM articles
