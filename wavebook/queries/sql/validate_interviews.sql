-- Each record's problems.
WITH records AS (
    SELECT *, count(*) AS n_copies FROM ${answers} GROUP BY ALL
), dated AS (
    SELECT *, CASE WHEN regexp_full_match(idate, '[0-9]{8}') THEN idate
                   WHEN regexp_full_match(idate, '[0-9]{6}') THEN idate[:4] || '19' || idate[5:]
              END AS digits,
           year(try_strptime(digits[5:] || '-' || digits[:2] || '-' || digits[3:4], '%Y-%m-%d'))
               AS interview_year
    FROM records
), checked AS (
    SELECT record_id, survey_year,
           n_copies > 1 AS repeated,
           coalesce(isnan(_state) OR isnan(seqno), true) AS no_key,
           weight IS NULL AS bad_weight,
           coalesce(interview_year - survey_year NOT IN (0, 1), true) AS bad_date,
           NOT isnan(genhlth) AND genhlth NOT IN (1, 2, 3, 4, 5, 7, 9) AS bad_code,
           NOT isnan(smokenow) AND smoke100 IS DISTINCT FROM 1 AS broken_skip
    FROM dated
)
SELECT record_id, problem, survey_year
FROM checked UNPIVOT (fails FOR problem IN (* EXCLUDE (record_id, survey_year)))
WHERE fails
