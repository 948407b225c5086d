WITH t AS (SELECT DISTINCT book_title AS title FROM books WHERE length(book_title) BETWEEN 1 AND 64),
p AS (SELECT left(title, CAST(n AS BIGINT)) AS prefix, title FROM (SELECT title, unnest(range(1, length(title) + 1)) AS n FROM t))
SELECT prefix, CAST(row_number() OVER (PARTITION BY prefix ORDER BY title) AS INTEGER) AS rank, title,
       count(*) OVER (PARTITION BY prefix) AS matches
FROM p QUALIFY rank <= 5
