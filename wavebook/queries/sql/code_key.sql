-- How often each dictionary key occurs in each coded variable and year.
SELECT survey_year, var_name, code, count(*) AS n_rows
FROM ${cell_keys} JOIN interviews USING (record_id, survey_year)
WHERE var_name NOT IN ('SEQNO', '_STSTR', '_PSU', 'IDATE', 'REMARK', '_FINALWT', '_LLCPWT')
GROUP BY ALL
