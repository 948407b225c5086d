WITH fed AS (
WITH lines AS (SELECT DISTINCT * FROM article_feed),
checked AS (SELECT *, CASE
    WHEN id IS NULL OR NOT regexp_full_match(trim(id, ' '), '-?[0-9]+') OR TRY_CAST(trim(id, ' ') AS BIGINT) IS NULL THEN 'bad_id'
    WHEN title_vector IS NULL OR NOT (starts_with(title_vector, '[') AND ends_with(title_vector, ']'))
         OR len(string_split(title_vector[2:-2], ',')) <> 768
         OR NOT list_bool_and(list_transform(string_split(title_vector[2:-2], ','),
                lambda x: regexp_full_match(x, ' *-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)? *'))) THEN 'bad_vector'
    WHEN coalesce(length(title) > 500, false) OR coalesce(length(link) > 500, false)
         OR coalesce(length(publication) > 500, false) THEN 'too_long'
    WHEN reading_time IS NULL OR NOT regexp_full_match(trim(reading_time, ' '), '-?[0-9]+') OR TRY_CAST(trim(reading_time, ' ') AS BIGINT) IS NULL OR claps IS NULL OR NOT regexp_full_match(trim(claps, ' '), '-?[0-9]+') OR TRY_CAST(trim(claps, ' ') AS BIGINT) IS NULL OR responses IS NULL OR NOT regexp_full_match(trim(responses, ' '), '-?[0-9]+') OR TRY_CAST(trim(responses, ' ') AS BIGINT) IS NULL THEN 'bad_number'
  END AS reason FROM lines),
accepted AS (SELECT file_name, line_no, CAST(trim(id, ' ') AS BIGINT) AS id, title,
    list_transform(string_split(title_vector[2:-2], ','), lambda x: CAST(trim(x) AS FLOAT)) AS title_vector,
    nullif(link, '') AS link, CAST(trim(reading_time, ' ') AS BIGINT) AS reading_time,
    nullif(publication, '') AS publication, CAST(trim(claps, ' ') AS BIGINT) AS claps,
    CAST(trim(responses, ' ') AS BIGINT) AS responses FROM checked WHERE reason IS NULL),
loaded AS (SELECT id, title, title_vector, link, reading_time, publication, claps, responses FROM accepted
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1)
SELECT * FROM articles WHERE id NOT IN (SELECT id FROM loaded)
UNION ALL SELECT * FROM loaded),
imported AS (
WITH articles AS (SELECT * FROM fed),
ok AS (SELECT * FROM import_batches WHERE row_ids IS NOT NULL AND titles IS NOT NULL AND links IS NOT NULL AND reading_times IS NOT NULL AND publications IS NOT NULL AND claps IS NOT NULL AND responses IS NOT NULL AND title_vectors IS NOT NULL AND len(titles) = len(row_ids) AND len(links) = len(row_ids) AND len(reading_times) = len(row_ids) AND len(publications) = len(row_ids) AND len(claps) = len(row_ids) AND len(responses) = len(row_ids) AND len(title_vectors) = 768 * len(row_ids) AND NOT coalesce(list_bool_or(list_transform(row_ids, lambda x: x IS NULL)), false) AND NOT coalesce(list_bool_or(list_transform(title_vectors, lambda x: x IS NULL)), false)),
p AS (SELECT *, unnest(generate_series(1, len(row_ids))) AS i FROM ok),
rows AS (SELECT batch_id, CAST(i - 1 AS INTEGER) AS pos, row_ids[i] AS id, titles[i] AS title,
                title_vectors[768 * (i - 1) + 1 : 768 * i] AS title_vector, links[i] AS link,
                reading_times[i] AS reading_time, publications[i] AS publication, claps[i] AS claps,
                responses[i] AS responses FROM p),
latest AS (SELECT id, title, title_vector, link, reading_time, publication, claps, responses FROM rows
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, pos DESC) = 1)
SELECT * FROM articles WHERE id NOT IN (SELECT id FROM latest)
UNION ALL SELECT * FROM latest),
fresh AS (
WITH articles AS (SELECT * FROM imported),
w AS (
  SELECT article_id AS id, op, payload FROM article_changes WHERE op IN ('insert', 'delete')
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY ts DESC, seq DESC) = 1),
p AS (SELECT id, op, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS j FROM w)
SELECT id, title, title_vector, link, reading_time, publication, claps, responses FROM articles
WHERE id NOT IN (SELECT id FROM w)
UNION ALL
SELECT p.id,
  CASE WHEN json_type(j, '$.title') = 'VARCHAR' THEN json_extract_string(j, '$.title') END,
  a.title_vector,
  CASE WHEN json_type(j, '$.link') = 'VARCHAR' THEN json_extract_string(j, '$.link') END,
  CASE WHEN json_type(j, '$.reading_time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.reading_time') AS BIGINT) END,
  CASE WHEN json_type(j, '$.publication') = 'VARCHAR' THEN json_extract_string(j, '$.publication') END,
  CASE WHEN json_type(j, '$.claps') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.claps') AS BIGINT) END,
  CASE WHEN json_type(j, '$.responses') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.responses') AS BIGINT) END
FROM p LEFT JOIN articles a ON a.id = p.id WHERE p.op = 'insert'),
c AS (SELECT CAST(row_number() OVER (ORDER BY id) - 1 AS INTEGER) AS list_id, title_vector AS cv FROM articles QUALIFY list_id < 2048),
before AS (SELECT a.id, c.list_id AS old_list FROM articles a, c QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY list_sum(list_transform(list_zip(a.title_vector, c.cv), lambda p: (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)) * (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)))), c.list_id) = 1),
now AS (SELECT a.id, c.list_id, list_sum(list_transform(list_zip(a.title_vector, c.cv), lambda p: (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)) * (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)))) AS score FROM fresh a, c WHERE a.title_vector IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY score, c.list_id) = 1)
SELECT f.id, f.title, f.publication, f.claps, now.list_id, now.score,
       CASE WHEN now.list_id IS NULL THEN 'pending' WHEN old_list IS NULL THEN 'added' WHEN old_list <> now.list_id THEN 'moved' ELSE 'kept' END AS index_state
FROM fresh f LEFT JOIN now USING (id) LEFT JOIN before USING (id)
