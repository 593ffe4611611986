-- One format's codes in numeric order.
SELECT code, code_label, row_number() OVER (
    ORDER BY CASE WHEN regexp_full_match(code, ' *[+-]?[0-9]+ *') THEN code::HUGEINT END NULLS LAST,
             code
)::INT AS sort_pos
FROM ${current_dictionary}
WHERE format_name = 'GENHLTH' AND survey_year = 2024
