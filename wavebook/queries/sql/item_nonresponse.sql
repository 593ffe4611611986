-- Rates of non-answers by year, state and question.
SELECT survey_year, state_code, var_name, count(*) AS n_asked,
       count(*) FILTER (list_contains(missing_codes, code)) AS n_nonanswers,
       n_nonanswers / n_asked AS nonresponse_rate
FROM ${numeric_cells} JOIN variable_rules USING (var_name)
WHERE value IS NOT NULL AND len(missing_codes) > 0
GROUP BY survey_year, state_code, var_name
