SELECT id, title, title_vector, link, reading_time, publication, claps, responses
FROM articles WHERE publication = 'The Launchpad'
