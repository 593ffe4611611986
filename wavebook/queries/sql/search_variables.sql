-- The variables whose description mentions diabetes.
SELECT DISTINCT var_name, var_label
FROM ${current_layout_entries}
WHERE lower(var_label) LIKE '%diabet%'
