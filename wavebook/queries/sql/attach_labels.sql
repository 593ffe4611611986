-- Every interview's labels under the conventional rules.
WITH labels AS (
    SELECT * FROM (SELECT record_id, lower(var_name) || '_lbl' AS name, label FROM ${cell_labels})
    PIVOT (max(label) FOR name IN (
        _state_lbl, callend_lbl, district_lbl, calllang_lbl, phonetyp_lbl, sex_lbl, sexvar_lbl,
        age_lbl, _ageg5yr_lbl, school_lbl, hhincome_lbl, jobstat_lbl, homelife_lbl, kids_lbl,
        genhlth_lbl, menthlth_lbl, bodydays_lbl, sleephrs_lbl, diabete2_lbl, diabete3_lbl,
        diabete4_lbl, diabonst_lbl, bphigh4_lbl, heartdx_lbl, wheeze_lbl, smoke100_lbl,
        smokenow_lbl, vapenow_lbl, drinkfrq_lbl, moveany_lbl, beltuse_lbl, insured_lbl,
        lastseen_lbl, _bmi_lbl))
)
SELECT record_id, survey_year, labels.* EXCLUDE (record_id)
FROM interviews LEFT JOIN labels USING (record_id)
