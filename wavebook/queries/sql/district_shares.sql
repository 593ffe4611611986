-- The answers and the direct weighted share of every year, state and district of both surveys.
WITH records AS (
    SELECT DISTINCT record_id, survey_year, _state, district, genhlth,
           CASE WHEN survey_year >= 2011 THEN _llcpwt ELSE _finalwt END AS weight
    FROM interviews
    UNION ALL
    SELECT DISTINCT record_id, survey_year, _state, district, genhlth,
           CASE WHEN survey_year >= 2011 THEN _llcpwt END
    FROM district_interviews
)
SELECT survey_year, _state AS state_code, district, count(*) AS n_answers,
       sum(weight * (genhlth >= 4)::INT) / sum(weight) AS direct_share
FROM records
WHERE genhlth IN (1, 2, 3, 4, 5) AND isfinite(_state) AND district != ''
  AND isfinite(weight) AND weight > 0
GROUP BY ALL
