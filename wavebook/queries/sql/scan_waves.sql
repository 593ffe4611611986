-- What each column of some years holds.
SELECT survey_year, column_name, n_rows, n_filled
FROM ${filled_cells}
WHERE survey_year IN (2024, 2010, 1999, 1990, 1900)
