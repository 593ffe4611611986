-- The percentile of every interview's measurements among the answers of its own year.
WITH cells AS (
    SELECT record_id, survey_year, upper(name) AS var_name, try_cast(trunc(value) AS BIGINT) AS code
    FROM interviews UNPIVOT (value FOR name IN (age, _bmi, _finalwt, _llcpwt))
), ranked AS (
    SELECT record_id, lower(var_name) || '_lbl' AS name,
           rank() OVER (PARTITION BY survey_year, var_name ORDER BY code) - 1 AS n_below,
           count(*) OVER (PARTITION BY survey_year, var_name) AS n_answers
    FROM cells LEFT JOIN variable_rules USING (var_name)
    WHERE code IS NOT NULL AND NOT coalesce(
        list_contains(missing_codes, code::VARCHAR),
        regexp_full_match(code::VARCHAR, '7{1,5}|9{1,5}'))
), banded AS (
    SELECT record_id, name, (100 * n_below // n_answers + 1) || ' of 100' AS label FROM ranked
), labels AS (
    SELECT * FROM banded
    PIVOT (max(label) FOR name IN (age_lbl, _bmi_lbl, _finalwt_lbl, _llcpwt_lbl))
)
SELECT record_id, survey_year, labels.* EXCLUDE (record_id)
FROM interviews LEFT JOIN labels USING (record_id)
