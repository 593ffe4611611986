-- The label of every key that occurs, under the analyst's rules.
WITH formats AS (
    SELECT survey_year, list(DISTINCT format_name) AS offered FROM code_labels GROUP BY ALL
), answered AS (
    SELECT survey_year, var_name, code, try_cast(code AS HUGEINT) AS number,
           CASE WHEN list_contains(offered, format_name) THEN format_name
                WHEN list_contains(offered, var_name) THEN var_name
                WHEN var_name[1] = '_' THEN 'S' || var_name[2:] END AS format_name
    FROM (SELECT DISTINCT survey_year, var_name, code FROM ${cell_keys})
    JOIN formats USING (survey_year) LEFT JOIN variable_rules USING (var_name)
    WHERE code <> 'BLANK'
      AND NOT coalesce(list_contains(missing_codes, code), regexp_full_match(code, '7{1,5}|9{1,5}'))
), entries AS (
    SELECT * EXCLUDE (code), code AS written, replace(code, ' ', '') AS packed,
           try_cast(regexp_extract(packed, '^-?\d+$') AS HUGEINT) AS single,
           try_cast(regexp_extract(packed, '^(-?\d+)-(-?\d+)$', 1) AS HUGEINT) AS low,
           try_cast(regexp_extract(packed, '^(-?\d+)-(-?\d+)$', 2) AS HUGEINT) AS high
    FROM code_labels
), matches AS (
    SELECT *, CASE WHEN written = code THEN 1 WHEN single = number THEN 2
                   WHEN number BETWEEN low AND high THEN 3
                   WHEN upper(written) = 'OTHER' THEN 4 END AS tier
    FROM answered JOIN entries USING (survey_year, format_name)
)
SELECT survey_year, var_name, code, code_label AS label
FROM matches
WHERE tier IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY survey_year, var_name, code ORDER BY tier, high - low, entry_id DESC) = 1
