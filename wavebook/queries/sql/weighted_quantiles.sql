-- Exact weighted quantiles of body mass index in each year.
WITH cumulative AS (
    SELECT survey_year, _bmi, unnest([10, 25, 50, 75, 90]) AS percentile,
           sum(weight) OVER (PARTITION BY survey_year ORDER BY _bmi) AS at_or_below,
           sum(weight) OVER (PARTITION BY survey_year) AS total,
           count(*) OVER (PARTITION BY survey_year) AS n_answers
    FROM ${answers} WHERE weight IS NOT NULL AND isfinite(_bmi)
)
SELECT survey_year, percentile, min(_bmi) AS bmi, n_answers
FROM cumulative
WHERE 100 * at_or_below >= percentile * total
GROUP BY ALL
