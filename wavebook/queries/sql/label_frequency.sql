-- One year's rows by general health label.
SELECT genhlth_lbl, count(*) AS n_rows,
       row_number() OVER (ORDER BY count(*) DESC, genhlth_lbl NULLS LAST)::INT AS sort_pos
FROM ${attach_labels}
WHERE survey_year = 2024
GROUP BY genhlth_lbl
