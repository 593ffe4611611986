-- The years that an incremental load has work for.
SELECT survey_year, count(*) FILTER (NOT forced) AS n_pending, count(*) FILTER (forced) AS n_inputs
FROM ${pending_releases}
GROUP BY ALL
HAVING n_pending > 0
