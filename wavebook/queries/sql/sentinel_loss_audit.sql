-- Codes on which the sentinel list and a variable's own list disagree.
WITH codes AS (
    SELECT survey_year, var_name, code, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER (PARTITION BY survey_year, var_name) AS affected_share
    FROM ${numeric_cells} WHERE value IS NOT NULL GROUP BY survey_year, var_name, code
)
SELECT survey_year, var_name, code,
       if(list_contains(missing_codes, code), 'missed', 'erased') AS finding, n_rows, affected_share
FROM codes JOIN variable_rules USING (var_name)
WHERE list_contains(missing_codes, code) <> regexp_full_match(code, '7{1,5}|9{1,5}')
