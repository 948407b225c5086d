SELECT id, reading_time, publication, claps FROM articles WHERE publication = 'The Launchpad'
