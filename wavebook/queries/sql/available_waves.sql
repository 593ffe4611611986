-- The years that are in the manifest and have a finished output.
SELECT survey_year, row_number() OVER (ORDER BY survey_year DESC)::INT AS recency,
       n_listed, n_stored
FROM (SELECT survey_year, count(*) AS n_listed FROM releases GROUP BY ALL)
JOIN (
    SELECT survey_year, count(DISTINCT release_id) AS n_stored
    FROM stored_outputs WHERE finished GROUP BY ALL
) USING (survey_year)
