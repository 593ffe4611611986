-- What each column of the union of all waves holds.
SELECT column_name,
       row_number() OVER (ORDER BY max(survey_year) DESC, arg_max(ord, survey_year))::INT AS ord,
       (SELECT count(*) FROM interviews) AS n_rows,
       sum(n_filled)::BIGINT AS n_filled,
       count_if(n_filled > 0)::INT AS n_years
FROM ${filled_cells}
GROUP BY column_name
