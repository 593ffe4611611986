-- For every column of every year's wave, the rows and those in which it is not null.
WITH years AS ${respondents_by_year}, filled(survey_year, column_name, n_filled) AS (
    SELECT survey_year, unnest(['YEAR', 'RECORD_ID']), n_rows FROM years
    UNION ALL
    SELECT survey_year, upper(name), count(*)
    FROM (SELECT survey_year, COLUMNS(* EXCLUDE (record_id, survey_year))::VARCHAR FROM interviews)
    UNPIVOT (cell FOR name IN (* EXCLUDE (survey_year)))
    WHERE cell NOT IN ('nan', '-nan') OR name IN ('idate', 'district', 'calllang', 'remark')
    GROUP BY ALL
    UNION ALL
    SELECT survey_year, var_name || '_lbl', count(label)
    FROM ${cell_labels} JOIN interviews USING (record_id, survey_year)
    GROUP BY ALL
)
SELECT survey_year, ord, column_name, is_label, n_rows, coalesce(n_filled, 0) AS n_filled
FROM ${column_inventory} JOIN years USING (survey_year)
LEFT JOIN filled USING (survey_year, column_name)
