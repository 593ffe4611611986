-- The twenty state-years with the most fair or poor health.
SELECT _state_lbl AS state_lbl, survey_year, count(*) AS n_answers,
       floor(1000 * count_if(genhlth_lbl IN ('Fair', 'Poor')) / count(*) + 0.5) / 10
           AS pct_fair_poor
FROM ${attach_labels}
WHERE genhlth_lbl IS NOT NULL
GROUP BY ALL
ORDER BY pct_fair_poor DESC, state_lbl NULLS LAST, survey_year
LIMIT 20
