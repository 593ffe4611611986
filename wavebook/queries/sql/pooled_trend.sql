-- Each state's yearly share beside the previous year's and three years pooled.
WITH points AS (
    SELECT state_code, survey_year, sum(weight * fair_poor) AS cases, sum(weight) AS total
    FROM ${health_answers} GROUP BY ALL
)
SELECT a.state_code, a.survey_year, a.cases / a.total AS prevalence,
       max(b.cases / b.total) FILTER (b.survey_year = a.survey_year - 1) AS previous_prevalence,
       sum(b.cases) / sum(b.total) AS pooled_prevalence, count(*)::INT AS n_pooled_years
FROM points a JOIN points b
  ON a.state_code IS NOT DISTINCT FROM b.state_code
 AND a.survey_year - b.survey_year BETWEEN 0 AND 2
 AND (a.survey_year >= 2011) = (b.survey_year >= 2011)
GROUP BY ALL
