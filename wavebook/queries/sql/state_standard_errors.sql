-- Each state's yearly fair or poor health with a standard error from all clusters of its strata.
WITH kept AS (
    SELECT * FROM ${health_answers} WHERE NOT isnan(_ststr) AND NOT isnan(_psu)
), states AS (
    SELECT row_number() OVER (ORDER BY survey_year, state_code) AS domain, survey_year, state_code,
           count(*) AS n_answers, sum(weight) AS total,
           sum(weight * fair_poor) / sum(weight) AS prevalence
    FROM kept GROUP BY survey_year, state_code
), scores AS (
    SELECT domain, k.survey_year, _ststr, _psu,
           sum(weight * (fair_poor - prevalence) / total) AS score
    FROM kept k JOIN states s
      ON k.survey_year = s.survey_year AND k.state_code IS NOT DISTINCT FROM s.state_code
    GROUP BY ALL
), strata AS (
    SELECT domain, _ststr, coalesce(count(*) * var_samp(coalesce(score, 0)), 0) AS variance
    FROM (SELECT DISTINCT domain, survey_year, _ststr FROM scores)
    JOIN (SELECT DISTINCT survey_year, _ststr, _psu FROM kept) USING (survey_year, _ststr)
    LEFT JOIN scores USING (domain, survey_year, _ststr, _psu)
    GROUP BY ALL
)
SELECT survey_year, state_code, n_answers, prevalence,
       if(sqrt(sum(variance)) <= 1e-9, 0, sqrt(sum(variance))) AS std_error,
       sum(variance) * n_answers / nullif(prevalence * (1 - prevalence), 0) AS design_effect
FROM strata JOIN states USING (domain)
GROUP BY survey_year, state_code, n_answers, prevalence
