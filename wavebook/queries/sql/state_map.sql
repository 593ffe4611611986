-- Diabetes by state and year, with rank and colour class.
WITH states AS (
    SELECT survey_year, state_code, count(*) AS n_answers,
           floor(1000 * sum(weight * diabetes) / sum(weight) + 0.5) / 10 AS pct
    FROM ${answers}
    WHERE weight IS NOT NULL AND diabetes IS NOT NULL AND state_code IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY survey_year ORDER BY pct DESC)::INT AS state_rank
    FROM states
)
SELECT *, (1 + 5 * (state_rank - 1) // count(*) OVER (PARTITION BY survey_year))::INT AS map_class
FROM ranked
