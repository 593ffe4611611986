-- Weighted totals and means by year and state.
WITH measured AS (
    SELECT *, 'fair_poor' AS measure, fair_poor::DOUBLE AS y FROM ${answers}
    UNION ALL
    SELECT *, 'mental_days',
           CASE WHEN menthlth BETWEEN 1 AND 30 THEN menthlth WHEN menthlth = 88 THEN 0 END
    FROM ${answers}
)
SELECT survey_year, state_code, measure, count(*) AS n_answers, sum(weight) AS weight_sum,
       sum(weight * y) AS weighted_total, sum(weight * y) / sum(weight) AS weighted_mean
FROM measured
WHERE weight IS NOT NULL AND y IS NOT NULL
GROUP BY ALL
