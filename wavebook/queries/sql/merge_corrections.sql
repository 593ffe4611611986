-- The latest version of each respondent.
SELECT survey_year, state_code, seqno, record_id,
       CASE WHEN NOT isnan(genhlth) THEN genhlth END AS genhlth,
       CASE WHEN NOT isnan(hhincome) THEN hhincome END AS hhincome,
       n_versions
FROM ${latest_versions}
