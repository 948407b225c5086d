WITH copies AS (SELECT file_name, line_no, count(*) AS n FROM article_feed GROUP BY ALL),
lines AS (SELECT DISTINCT * FROM article_feed),
checked AS (SELECT *, CASE
    WHEN id IS NULL OR NOT regexp_full_match(trim(id, ' '), '-?[0-9]+') OR TRY_CAST(trim(id, ' ') AS BIGINT) IS NULL THEN 'bad_id'
    WHEN title_vector IS NULL OR NOT (starts_with(title_vector, '[') AND ends_with(title_vector, ']'))
         OR len(string_split(title_vector[2:-2], ',')) <> 768
         OR NOT list_bool_and(list_transform(string_split(title_vector[2:-2], ','),
                lambda x: regexp_full_match(x, ' *-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)? *'))) THEN 'bad_vector'
    WHEN coalesce(length(title) > 500, false) OR coalesce(length(link) > 500, false)
         OR coalesce(length(publication) > 500, false) THEN 'too_long'
    WHEN reading_time IS NULL OR NOT regexp_full_match(trim(reading_time, ' '), '-?[0-9]+') OR TRY_CAST(trim(reading_time, ' ') AS BIGINT) IS NULL OR claps IS NULL OR NOT regexp_full_match(trim(claps, ' '), '-?[0-9]+') OR TRY_CAST(trim(claps, ' ') AS BIGINT) IS NULL OR responses IS NULL OR NOT regexp_full_match(trim(responses, ' '), '-?[0-9]+') OR TRY_CAST(trim(responses, ' ') AS BIGINT) IS NULL THEN 'bad_number'
  END AS reason FROM lines)
SELECT c.file_name, count(*) AS lines, sum(c.n) - count(*) AS repeated,
  count(*) FILTER (WHERE reason IS NULL) AS accepted,
  count(*) FILTER (WHERE reason = 'bad_id') AS bad_id, count(*) FILTER (WHERE reason = 'bad_vector') AS bad_vector,
  count(*) FILTER (WHERE reason = 'too_long') AS too_long, count(*) FILTER (WHERE reason = 'bad_number') AS bad_number
FROM copies c JOIN checked k ON k.file_name = c.file_name AND k.line_no = c.line_no GROUP BY c.file_name
