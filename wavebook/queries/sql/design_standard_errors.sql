-- Yearly fair or poor health with its linearized standard error.
WITH clusters AS (
    SELECT survey_year, _ststr, _psu, sum(weight * fair_poor) AS cases, sum(weight) AS total
    FROM ${health_answers} WHERE NOT isnan(_ststr) AND NOT isnan(_psu) GROUP BY ALL
), years AS (
    SELECT survey_year, sum(cases) / sum(total) AS share, sum(total) AS year_total
    FROM clusters GROUP BY ALL
), strata AS (
    SELECT survey_year, _ststr, share, count(*) AS m,
           count(*) * var_pop((cases - share * total) / year_total) AS squares
    FROM clusters JOIN years USING (survey_year) GROUP BY ALL
), errors AS (
    SELECT survey_year, count(*) AS n_strata, sum(m)::BIGINT AS n_clusters, share,
           sqrt(sum(if(m > 1, m / (m - 1) * squares, 0))) AS error
    FROM strata GROUP BY ALL
)
SELECT survey_year, n_strata, n_clusters,
       if(share <= 1e-9, 0, share) AS prevalence,
       if(error <= 1e-9, 0, error) AS std_error,
       if(share - 1.96 * error <= 1e-9, 0, share - 1.96 * error) AS ci_low,
       if(share + 1.96 * error <= 1e-9, 0, least(share + 1.96 * error, 1)) AS ci_high
FROM errors
