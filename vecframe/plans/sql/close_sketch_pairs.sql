WITH items AS (SELECT DISTINCT article_id, sketch FROM title_sketches WHERE octet_length(sketch) = 32),
w AS (SELECT article_id, sketch, CAST(('0x' || substr(hex(items.sketch), 1, 16)) AS UBIGINT) AS w0, CAST(('0x' || substr(hex(items.sketch), 17, 16)) AS UBIGINT) AS w1, CAST(('0x' || substr(hex(items.sketch), 33, 16)) AS UBIGINT) AS w2, CAST(('0x' || substr(hex(items.sketch), 49, 16)) AS UBIGINT) AS w3 FROM items),
s AS (SELECT a.article_id AS left_id, a.sketch AS left_sketch, b.article_id AS right_id, b.sketch AS right_sketch,
             CAST(CAST(bit_count(xor(a.w0, b.w0)) AS INTEGER) + CAST(bit_count(xor(a.w1, b.w1)) AS INTEGER) + CAST(bit_count(xor(a.w2, b.w2)) AS INTEGER) + CAST(bit_count(xor(a.w3, b.w3)) AS INTEGER) AS INTEGER) AS hamming, CAST(bit_count(a.w0 & b.w0) AS INTEGER) + CAST(bit_count(a.w1 & b.w1) AS INTEGER) + CAST(bit_count(a.w2 & b.w2) AS INTEGER) + CAST(bit_count(a.w3 & b.w3) AS INTEGER) AS i, CAST(bit_count(a.w0 | b.w0) AS INTEGER) + CAST(bit_count(a.w1 | b.w1) AS INTEGER) + CAST(bit_count(a.w2 | b.w2) AS INTEGER) + CAST(bit_count(a.w3 | b.w3) AS INTEGER) AS u
      FROM w a JOIN w b ON a.article_id < b.article_id OR (a.article_id = b.article_id AND a.sketch < b.sketch))
SELECT left_id, left_sketch, right_id, right_sketch, hamming,
       CASE WHEN u = 0 THEN 0.0 ELSE 1 - i / u END AS tanimoto FROM s WHERE hamming <= 8
