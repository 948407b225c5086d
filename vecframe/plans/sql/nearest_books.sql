WITH v AS (SELECT DISTINCT * FROM books
           WHERE len(book_intro) = 4 AND list_bool_and(list_transform(book_intro, lambda x: x IS NOT NULL))
             AND length(book_title) <= 64),
s AS (SELECT book_id, book_title, list_sum(list_transform(book_intro, lambda x: (CAST(x AS DOUBLE) - 3) * (CAST(x AS DOUBLE) - 3))) AS score FROM v)
SELECT CAST(row_number() OVER (ORDER BY score, book_id, book_title) AS INTEGER) AS rank, book_id, score, book_title
FROM s QUALIFY rank <= 5
