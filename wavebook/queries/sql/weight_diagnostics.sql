-- The usable weights of each year and state.
SELECT survey_year, state_code, count(weight) AS n_usable, count(*) - count(weight) AS n_unusable,
       sum(weight) AS weight_sum, min(weight) AS weight_min, max(weight) AS weight_max,
       sum(weight) ** 2 / sum(weight ** 2) AS effective_n, n_usable / effective_n AS design_effect
FROM ${answers}
GROUP BY survey_year, state_code
