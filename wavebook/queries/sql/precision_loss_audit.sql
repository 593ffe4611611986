-- The variables that narrowing to 32 bits changes.
SELECT survey_year, var_name, count(*) AS n_values, count_if(value <> narrow)::BIGINT AS n_changed,
       max(abs(value - narrow)) AS max_error, count(DISTINCT value) AS n_distinct,
       count(DISTINCT narrow) AS n_distinct_narrowed
FROM (SELECT *, try_cast(value AS FLOAT)::DOUBLE AS narrow FROM ${numeric_cells})
WHERE isfinite(narrow)
GROUP BY ALL
HAVING n_changed > 0
