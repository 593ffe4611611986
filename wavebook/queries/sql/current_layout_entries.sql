-- The latest layout entry for each variable and year.
SELECT var_name, survey_year, var_label, section_name FROM layout_entries
QUALIFY entry_id = max(entry_id) OVER (PARTITION BY var_name, survey_year)
