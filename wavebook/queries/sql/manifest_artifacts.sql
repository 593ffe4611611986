-- Every file that the manifest names, with the id of the fetched file if there is one.
WITH listed AS (
    SELECT release_id, kind, survey_year, base_url || path AS url,
           string_split(path, '/')[-1] AS file_name
    FROM releases
    UNPIVOT (path FOR kind IN (
        xpt_zip, format_zip, format_sas, sasout_sas, layout_html, codebook_zip))
    WHERE path <> ''
)
SELECT release_id, kind, survey_year, url, file_name,
       concat_ws('/', survey_year, release_id, file_name) AS local_path, max(file_id) AS file_id
FROM listed LEFT JOIN raw_files USING (release_id, file_name)
GROUP BY ALL
