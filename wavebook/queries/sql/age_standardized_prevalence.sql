-- Diabetes by year and state, crude and adjusted to the standard age mix.
WITH standard AS (
    SELECT category, sum(adults)::DOUBLE AS adults FROM population_targets
    WHERE survey_year = 2020 AND margin = 'age' AND adults > 0 GROUP BY ALL
), bands AS (
    SELECT survey_year, state_code, category, adults,
           sum(weight * diabetes) AS cases, sum(weight) AS total
    FROM ${answers} JOIN standard ON _ageg5yr = category
    WHERE weight IS NOT NULL AND diabetes IS NOT NULL
    GROUP BY ALL
)
SELECT survey_year, state_code, count(*)::INT AS n_bands, sum(cases) / sum(total) AS crude,
       sum(adults * cases / total) / sum(adults) AS adjusted
FROM bands
GROUP BY ALL
