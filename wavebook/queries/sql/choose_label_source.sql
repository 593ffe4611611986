-- Each release's best label source among the fetched files.
SELECT release_id, survey_year, kind, file_id, file_name
FROM ${manifest_artifacts}
WHERE file_id IS NOT NULL AND kind IN ('format_zip', 'format_sas', 'sasout_sas')
QUALIFY row_number() OVER (
    PARTITION BY release_id
    ORDER BY list_position(['format_zip', 'format_sas', 'sasout_sas'], kind)) = 1
