SELECT id, reading_time, publication, claps FROM articles WHERE claps >= 10000
