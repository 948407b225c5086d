WITH items AS (SELECT DISTINCT article_id, sketch FROM title_sketches WHERE octet_length(sketch) = 32),
w AS (SELECT article_id, sketch, CAST(('0x' || substr(hex(items.sketch), 1, 16)) AS UBIGINT) AS w0, CAST(('0x' || substr(hex(items.sketch), 17, 16)) AS UBIGINT) AS w1, CAST(('0x' || substr(hex(items.sketch), 33, 16)) AS UBIGINT) AS w2, CAST(('0x' || substr(hex(items.sketch), 49, 16)) AS UBIGINT) AS w3 FROM items),
s AS (SELECT a.article_id, a.sketch, b.article_id AS neighbor_id, b.sketch AS neighbor_sketch,
             CAST(CAST(bit_count(xor(a.w0, b.w0)) AS INTEGER) + CAST(bit_count(xor(a.w1, b.w1)) AS INTEGER) + CAST(bit_count(xor(a.w2, b.w2)) AS INTEGER) + CAST(bit_count(xor(a.w3, b.w3)) AS INTEGER) AS INTEGER) AS hamming
      FROM w a JOIN w b ON NOT (a.article_id = b.article_id AND a.sketch = b.sketch))
SELECT article_id, sketch,
       CAST(row_number() OVER (PARTITION BY article_id, sketch ORDER BY hamming, neighbor_id, neighbor_sketch) AS INTEGER) AS rank,
       neighbor_id, neighbor_sketch, hamming
FROM s QUALIFY rank <= 5
