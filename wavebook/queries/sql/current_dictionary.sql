-- The latest entry for each year, format and code.
SELECT * FROM code_labels
QUALIFY entry_id = max(entry_id) OVER (PARTITION BY survey_year, format_name, code)
