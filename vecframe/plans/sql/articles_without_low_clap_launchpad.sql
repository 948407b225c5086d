SELECT * FROM articles WHERE NOT coalesce(publication = 'The Launchpad' AND claps < 100, false)
