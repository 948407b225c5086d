WITH n AS (SELECT id, title_vector, sqrt(list_sum(list_transform(title_vector, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) AS norm FROM articles)
SELECT id, norm, CASE WHEN norm > 0 THEN list_transform(title_vector, lambda x: CAST(x AS DOUBLE) / norm)
                      ELSE CAST(title_vector AS DOUBLE[]) END AS unit_vector FROM n
