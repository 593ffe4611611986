-- One description per variable and available year.
SELECT * FROM ${current_layout_entries}
WHERE survey_year IN (SELECT survey_year FROM ${available_waves})
