-- The format of each year's variables.
WITH variables AS (
    SELECT survey_year, upper(var_name) AS var_name FROM wave_columns
    UNION
    SELECT survey_year, upper(var_name) FROM layout_entries
), formats AS (
    SELECT survey_year, list(DISTINCT format_name) AS offered FROM code_labels GROUP BY ALL
), bound AS (
    SELECT *, CASE WHEN list_contains(offered, format_name) THEN 'explicit'
                   WHEN list_contains(offered, var_name) THEN 'same_name'
                   WHEN var_name[1] = '_' AND list_contains(offered, 'S' || var_name[2:])
                   THEN 's_prefix' ELSE 'unbound' END AS bound_by
    FROM variables LEFT JOIN formats USING (survey_year) LEFT JOIN variable_rules USING (var_name)
)
SELECT survey_year, var_name,
       CASE bound_by WHEN 'explicit' THEN format_name WHEN 'same_name' THEN var_name
                     WHEN 's_prefix' THEN 'S' || var_name[2:] END AS format_name,
       bound_by
FROM bound
