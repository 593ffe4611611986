-- The columns of every year's wave.
WITH variables AS (
    SELECT survey_year, var_name, min(column_id) AS column_id
    FROM (SELECT column_id, survey_year, upper(var_name) AS var_name FROM wave_columns)
    SEMI JOIN ${cell_keys} USING (survey_year, var_name)
    GROUP BY ALL
), stored(survey_year, part, column_id, is_label, column_name, column_type) AS (
    SELECT survey_year, 1, 0, false, 'YEAR', 'smallint' FROM interviews
    UNION
    SELECT survey_year, 2, 0, false, 'RECORD_ID', 'bigint' FROM interviews
    UNION
    SELECT survey_year, 3, column_id, false, var_name,
           if(var_name IN ('IDATE', 'DISTRICT', 'CALLLANG', 'REMARK'), 'string', 'float')
    FROM variables
    UNION
    SELECT survey_year, 3, column_id, true, var_name || '_lbl', 'string'
    FROM variables SEMI JOIN ${cell_labels} USING (survey_year, var_name)
)
SELECT survey_year,
       row_number() OVER (PARTITION BY survey_year ORDER BY part, column_id, is_label)::INT AS ord,
       column_name, column_type, is_label
FROM stored
