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
UNION ALL SELECT * FROM loaded
