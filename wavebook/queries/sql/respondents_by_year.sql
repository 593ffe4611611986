-- The rows of every year.
SELECT survey_year, count(*) AS n_rows FROM interviews GROUP BY ALL
