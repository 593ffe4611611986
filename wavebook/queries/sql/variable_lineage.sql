-- Families of names connected through shared labels.
WITH RECURSIVE uses AS (
    SELECT DISTINCT var_name, regexp_replace(trim(lower(var_label), ' '), ' +', ' ', 'g') AS wording
    FROM layout_entries
), links AS (
    SELECT DISTINCT a.var_name AS one, b.var_name AS other
    FROM uses a JOIN uses b USING (wording) WHERE wording <> ''
), reached(var_name, origin) AS (
    SELECT var_name, var_name FROM uses
    UNION
    SELECT other, origin FROM reached JOIN links ON one = var_name WHERE origin < other
), members AS (
    SELECT var_name, min(origin) AS family FROM reached GROUP BY ALL
), families AS (
    SELECT family, count(DISTINCT var_name) AS n_names,
           min(survey_year) AS first_year, max(survey_year) AS last_year
    FROM members JOIN layout_entries USING (var_name) GROUP BY ALL
)
SELECT var_name, families.* FROM members JOIN families USING (family)
