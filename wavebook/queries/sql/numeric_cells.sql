-- One row per interview and numeric variable, with its value if that is finite.
SELECT record_id, survey_year, state_code, upper(name) AS var_name,
       CASE WHEN isfinite(cell) THEN cell END AS value,
       try_cast(trunc(value) AS BIGINT)::VARCHAR AS code
FROM (
    SELECT * EXCLUDE (received_at, idate, district, calllang, remark),
           CASE WHEN NOT isnan(_state) THEN _state END AS state_code
    FROM interviews
) UNPIVOT INCLUDE NULLS (cell FOR name IN (* EXCLUDE (record_id, survey_year, state_code)))
