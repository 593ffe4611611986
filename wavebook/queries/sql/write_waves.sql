-- The size, labels and total stored weight of every wave.
WITH sizes AS (
    SELECT survey_year, n_rows, max(ord) AS n_columns,
           sum(if(is_label, n_filled, 0))::BIGINT AS n_labels
    FROM ${filled_cells} GROUP BY ALL
), weights AS (
    SELECT survey_year, sum(narrow::DOUBLE) FILTER (isfinite(narrow)) AS weight_sum
    FROM (SELECT survey_year, try_cast(stated_weight AS FLOAT) AS narrow FROM ${answers})
    JOIN ${column_inventory} USING (survey_year)
    WHERE column_name = if(survey_year >= 2011, '_LLCPWT', '_FINALWT')
    GROUP BY ALL
)
SELECT * FROM sizes LEFT JOIN weights USING (survey_year)
