-- One variable's description in every year.
SELECT survey_year, var_name, var_label, section_name
FROM ${current_layout_entries}
WHERE var_name = 'MENTHLTH'
