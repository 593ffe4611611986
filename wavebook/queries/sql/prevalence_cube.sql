-- Fair or poor health for every subset of year, state, sex and age.
WITH kept AS (
    SELECT *, CASE WHEN stated_sex IN (1, 2) THEN stated_sex::INT END AS sex_code,
           CASE WHEN list_contains(range(1, 14), _ageg5yr) THEN _ageg5yr::INT END AS age_band
    FROM ${health_answers}
)
SELECT grouping(survey_year, state_code, sex_code, age_band)::INT AS rolled_up,
       survey_year, state_code, sex_code, age_band, count(*) AS n_answers,
       CASE WHEN count(*) >= 50 THEN sum(weight * fair_poor) / sum(weight) END AS prevalence
FROM kept
GROUP BY CUBE (survey_year, state_code, sex_code, age_band)
HAVING count(*) > 0
