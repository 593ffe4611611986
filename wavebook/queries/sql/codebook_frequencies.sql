-- Rows and weighted percentage of each code of each bound variable.
SELECT survey_year, var_name, code, entry_id IS NOT NULL AS in_dictionary, code_label,
       count(*) AS n_rows,
       100 * coalesce(sum(weight), 0) / sum(sum(weight)) OVER (PARTITION BY survey_year, var_name)
           AS weighted_pct
FROM ${cell_labels}
JOIN (SELECT record_id, weight FROM ${answers}) USING (record_id)
JOIN (SELECT DISTINCT survey_year, upper(var_name) AS var_name FROM wave_columns)
    USING (survey_year, var_name)
GROUP BY survey_year, var_name, code, entry_id, code_label
