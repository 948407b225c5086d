WITH m AS (SELECT DISTINCT article_id, ts, seq, op, payload FROM article_changes),
j AS (SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN payload END AS p FROM m),
t AS (SELECT seq, article_id, op, p,
        json_type(p) AS tp,
        json_type(p, '$.title') AS t_title, json_type(p, '$.link') AS t_link,
        json_type(p, '$.publication') AS t_pub, json_type(p, '$.reading_time') AS t_rt,
        json_type(p, '$.claps') AS t_claps, json_type(p, '$.responses') AS t_resp FROM j),
r AS (SELECT seq, article_id, CASE
        WHEN op IS NULL OR op NOT IN ('insert', 'delete') THEN 'bad_op'
        WHEN op = 'insert' AND (p IS NULL OR tp IS DISTINCT FROM 'OBJECT') THEN 'bad_payload'
        WHEN op = 'insert' AND (t_title IS NULL OR t_link IS NULL OR t_pub IS NULL OR t_rt IS NULL
                                OR t_claps IS NULL OR t_resp IS NULL) THEN 'missing_field'
        WHEN op = 'insert' AND (t_title <> 'VARCHAR' OR t_link NOT IN ('VARCHAR', 'NULL')
                                OR t_pub NOT IN ('VARCHAR', 'NULL') OR t_rt NOT IN ('BIGINT', 'UBIGINT')
                                OR t_claps NOT IN ('BIGINT', 'UBIGINT') OR t_resp NOT IN ('BIGINT', 'UBIGINT')) THEN 'bad_type'
      END AS reason FROM t)
SELECT seq, article_id, reason FROM r WHERE reason IS NOT NULL
