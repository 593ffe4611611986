-- Schooling against general health in each year.
WITH kept AS (
    SELECT survey_year, school, genhlth, weight FROM ${health_answers}
    WHERE school IN (1, 2, 3, 4, 5, 6)
), grid AS (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS genhlth
    FROM (SELECT DISTINCT survey_year, unnest([1, 2, 3, 4, 5, 6]) AS school FROM kept)
), cells AS (
    SELECT grid.*, count(weight) AS n_rows, coalesce(sum(weight), 0) AS weight_sum
    FROM grid LEFT JOIN kept USING (survey_year, school, genhlth)
    GROUP BY ALL
)
SELECT *,
       100 * weight_sum / nullif(sum(weight_sum) OVER (PARTITION BY survey_year, school), 0)
           AS row_pct,
       100 * weight_sum / nullif(sum(weight_sum) OVER (PARTITION BY survey_year, genhlth), 0)
           AS column_pct,
       100 * weight_sum / sum(weight_sum) OVER (PARTITION BY survey_year) AS total_pct
FROM cells
