-- Missing and distinct values, range and mean of every numeric variable in every year.
SELECT survey_year, var_name, count(value) AS n_filled, count(*) - count(value) AS n_missing,
       count(DISTINCT value) AS n_distinct, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value
FROM ${numeric_cells}
GROUP BY ALL
