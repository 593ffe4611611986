-- One row per record and bound variable: its key, the dictionary's entry and the masked label.
WITH formats AS (
    SELECT survey_year, list(DISTINCT format_name) AS offered FROM code_labels GROUP BY ALL
), bound AS (
    SELECT * EXCLUDE (offered),
           CASE WHEN list_contains(offered, var_name) THEN var_name
                WHEN var_name[1] = '_' AND list_contains(offered, 'S' || var_name[2:])
                THEN 'S' || var_name[2:] END AS format_name
    FROM ${cell_keys} JOIN formats USING (survey_year)
)
SELECT *, CASE WHEN NOT regexp_full_match(code, '7{1,5}|9{1,5}|BLANK') THEN code_label END AS label
FROM bound LEFT JOIN ${current_dictionary} USING (survey_year, format_name, code)
WHERE format_name IS NOT NULL
