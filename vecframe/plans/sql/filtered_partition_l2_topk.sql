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
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1),
places AS (SELECT *, '_default' AS partition FROM articles UNION ALL SELECT *, 'feed' FROM loaded),
q AS (SELECT r.request_id, r.top_k, o.partition_names AS names, o.filter,
        coalesce(r.query_vector, a.title_vector) AS v
      FROM search_requests r JOIN request_options o USING (request_id) LEFT JOIN articles a ON a.id = r.ref_id),
valid AS (SELECT request_id, top_k, names, v,
        CASE WHEN filter IS NULL THEN [] ELSE regexp_extract_all(filter, '[a-z_]+ *(?:(?:==|>=|<=) *[0-9]+|== *"[^"]*")') END AS parts
      FROM q WHERE len(v) = 768 AND (filter IS NULL OR regexp_full_match(filter,
        ' *(?:(?:id|reading_time|claps|responses) *(?:==|>=|<=) *[0-9]+|(?:title|link|publication) *== *"[^"]*")(?: +and +(?:(?:id|reading_time|claps|responses) *(?:==|>=|<=) *[0-9]+|(?:title|link|publication) *== *"[^"]*"))* *'))),
s AS (SELECT q.request_id, q.top_k, a.id, a.partition, a.title, a.publication, list_sum(list_transform(list_zip(q.v, a.title_vector), lambda p: (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)) * (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)))) AS score
      FROM valid q JOIN places a ON (coalesce(len(q.names), 0) = 0 OR list_contains(q.names, a.partition))
        AND coalesce(list_bool_and(list_transform(q.parts, lambda p: coalesce(CASE
          WHEN starts_with(p, 'title') THEN a.title = regexp_extract(p, '"([^"]*)"', 1)
          WHEN starts_with(p, 'link') THEN a.link = regexp_extract(p, '"([^"]*)"', 1)
          WHEN starts_with(p, 'publication') THEN a.publication = regexp_extract(p, '"([^"]*)"', 1)
          WHEN contains(p, '>=') THEN CASE regexp_extract(p, '^[a-z_]+') WHEN 'id' THEN a.id WHEN 'reading_time' THEN a.reading_time
            WHEN 'claps' THEN a.claps ELSE a.responses END >= CAST(regexp_extract(p, '[0-9]+$') AS BIGINT)
          WHEN contains(p, '<=') THEN CASE regexp_extract(p, '^[a-z_]+') WHEN 'id' THEN a.id WHEN 'reading_time' THEN a.reading_time
            WHEN 'claps' THEN a.claps ELSE a.responses END <= CAST(regexp_extract(p, '[0-9]+$') AS BIGINT)
          ELSE CASE regexp_extract(p, '^[a-z_]+') WHEN 'id' THEN a.id WHEN 'reading_time' THEN a.reading_time
            WHEN 'claps' THEN a.claps ELSE a.responses END = CAST(regexp_extract(p, '[0-9]+$') AS BIGINT) END, false))), true)
      WHERE len(a.title_vector) = 768)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY score, id, partition) AS INTEGER) AS rank,
  id, partition, score, title, publication FROM s QUALIFY rank <= top_k
