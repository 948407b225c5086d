WITH s AS (SELECT publication, count(*) AS article_count,
                  lower(trim(regexp_replace(publication, '\s+', ' ', 'g'), ' ')) AS publication_key
           FROM articles WHERE publication IS NOT NULL GROUP BY publication),
k AS (SELECT publication_key, count(*) AS spellings FROM s GROUP BY publication_key HAVING count(*) > 1)
SELECT s.publication_key, s.publication, s.article_count, k.spellings FROM s JOIN k USING (publication_key)
