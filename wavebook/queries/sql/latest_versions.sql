-- Each respondent's winning record, with the number of records the respondent has.
SELECT *, count(DISTINCT record_id) OVER (PARTITION BY survey_year, _state, seqno) AS n_versions
FROM ${answers}
WHERE NOT isnan(_state) AND NOT isnan(seqno)
QUALIFY row_number() OVER (
    PARTITION BY survey_year, _state, seqno ORDER BY received_at DESC, record_id DESC) = 1
