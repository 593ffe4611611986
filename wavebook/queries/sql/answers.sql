-- The interviews with their usable weight and the answers that the estimates are about.
SELECT *,
       CASE WHEN survey_year >= 2011 THEN _llcpwt ELSE _finalwt END AS stated_weight,
       CASE WHEN isfinite(stated_weight) AND stated_weight > 0 THEN stated_weight END AS weight,
       CASE WHEN NOT isnan(_state) THEN _state END AS state_code,
       CASE WHEN survey_year >= 2019 THEN sexvar ELSE sex END AS stated_sex,
       CASE WHEN genhlth IN (1, 2, 3, 4, 5) THEN (genhlth >= 4)::INT END AS fair_poor,
       CASE WHEN survey_year <= 2010 THEN diabete2 WHEN survey_year <= 2018 THEN diabete3
            ELSE diabete4 END AS diabetes_code,
       CASE WHEN diabetes_code IN (1, 2, 3, 4) THEN (diabetes_code = 1)::INT END AS diabetes
FROM interviews
