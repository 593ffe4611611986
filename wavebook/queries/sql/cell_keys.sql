-- One row per record and variable, with the cell's dictionary key.
SELECT record_id, survey_year, upper(name) AS var_name,
       coalesce(CASE WHEN regexp_full_match(cell, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                      AND isfinite(try_cast(cell AS DOUBLE))
                     THEN printf('%.0f', trunc(try_cast(cell AS DOUBLE)))
                              .regexp_replace('^-0$', '0') END,
                'BLANK') AS code
FROM (
    SELECT DISTINCT record_id, survey_year,
           COLUMNS(* EXCLUDE (record_id, survey_year, received_at))::VARCHAR
    FROM interviews
) UNPIVOT INCLUDE NULLS (cell FOR name IN (* EXCLUDE (record_id, survey_year)))
