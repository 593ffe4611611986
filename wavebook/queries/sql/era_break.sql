-- Each state's trend before and after the change of sampling frame.
WITH points AS (
    SELECT state_code, survey_year - 2011 AS x, sum(weight * fair_poor) / sum(weight) AS y
    FROM ${health_answers} GROUP BY ALL
), lines AS (
    SELECT state_code, x >= 0 AS is_late, count(*)::INT AS n,
           covar_pop(y, x) / nullif(var_pop(x), 0) AS slope, avg(y) - slope * avg(x) AS level
    FROM points GROUP BY state_code, is_late
), states AS (
    SELECT state_code,
           coalesce(max(n) FILTER (NOT is_late), 0) AS n_before,
           coalesce(max(n) FILTER (is_late), 0) AS n_after,
           max(slope) FILTER (NOT is_late) AS slope_before,
           max(slope) FILTER (is_late) AS slope_after,
           max(level) FILTER (is_late) - max(level) FILTER (NOT is_late) AS jump
    FROM lines GROUP BY state_code
)
SELECT * REPLACE (
    if(abs(slope_before) <= 1e-9, 0, slope_before) AS slope_before,
    if(abs(slope_after) <= 1e-9, 0, slope_after) AS slope_after,
    if(abs(jump) <= 1e-9, 0, jump) AS jump)
FROM states
