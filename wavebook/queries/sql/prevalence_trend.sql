-- The percentage of fair or poor health in each year.
SELECT survey_year, count(*) AS n_answers,
       floor(1000 * count_if(genhlth_lbl IN ('Fair', 'Poor')) / count(*) + 0.5) / 10
           AS pct_fair_poor
FROM ${attach_labels}
WHERE genhlth_lbl IS NOT NULL
GROUP BY ALL
