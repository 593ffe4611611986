-- Codes added, dropped or reworded since the format's previous year.
WITH entries AS ${current_dictionary}, steps AS (
    SELECT *, lag(survey_year) OVER (PARTITION BY format_name ORDER BY survey_year) AS previous_year
    FROM (SELECT DISTINCT format_name, survey_year FROM entries)
    QUALIFY previous_year IS NOT NULL
), earlier AS (
    SELECT s.*, code, code_label AS old_label, true AS was_there
    FROM steps s JOIN entries e ON e.format_name = s.format_name AND e.survey_year = previous_year
), later AS (
    SELECT s.*, code, code_label AS new_label, true AS is_there
    FROM steps s JOIN entries USING (format_name, survey_year)
)
SELECT format_name, survey_year, code, previous_year,
       CASE WHEN was_there IS NULL THEN 'added'
            WHEN is_there IS NULL THEN 'dropped'
            WHEN lower(trim(old_label, ' ')) IS DISTINCT FROM lower(trim(new_label, ' '))
            THEN 'reworded' END AS drift,
       old_label, new_label
FROM earlier FULL JOIN later USING (format_name, survey_year, previous_year, code)
WHERE drift IS NOT NULL
