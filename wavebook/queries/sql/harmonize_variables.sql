-- Each record's answer to every concept that its year asked.
WITH cells AS (
    SELECT DISTINCT * FROM ${numeric_cells}
), sources AS (
    SELECT survey_year, r.*
    FROM wave_columns c JOIN variable_rules r ON upper(c.var_name) = r.var_name
    WHERE concept IS NOT NULL AND r.var_name IN (SELECT var_name FROM cells)
    QUALIFY row_number() OVER (PARTITION BY survey_year, concept ORDER BY column_id) = 1
)
SELECT record_id, concept, survey_year, var_name AS source_var,
       CASE WHEN NOT coalesce(list_contains(missing_codes, code), false) THEN code::BIGINT END
           AS answer_code
FROM cells JOIN sources USING (survey_year, var_name)
