-- One year's real answers on general health, with state and weight.
SELECT record_id, label AS state_lbl, genhlth,
       CASE WHEN NOT isnan(_llcpwt) THEN _llcpwt END AS weight
FROM interviews
LEFT JOIN (SELECT record_id, label FROM ${cell_labels} WHERE var_name = '_STATE') USING (record_id)
WHERE survey_year = 2024 AND genhlth < 7 AND NOT isnan(genhlth)
