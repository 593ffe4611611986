-- Each year's dictionary without the labels of sentinel codes.
SELECT survey_year, format_name, code,
       CASE WHEN NOT regexp_full_match(upper(code), '7{1,5}|9{1,5}|BLANK') THEN code_label END
           AS code_label
FROM ${current_dictionary}
