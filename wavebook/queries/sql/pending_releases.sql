-- The queues of an incremental and of a forced load.
WITH inputs AS (
    SELECT a.release_id, a.survey_year, count(o.output_id) AS n_attempts,
           coalesce(bool_or(o.finished), false) AS done
    FROM ${manifest_artifacts} a LEFT JOIN stored_outputs o USING (release_id)
    WHERE kind = 'xpt_zip' AND file_id IS NOT NULL
    GROUP BY ALL
), queued AS (
    SELECT true AS forced, * FROM inputs UNION ALL SELECT false, * FROM inputs WHERE NOT done
)
SELECT forced, release_id, survey_year,
       row_number() OVER (PARTITION BY forced ORDER BY survey_year DESC, release_id) AS queue_pos,
       n_attempts
FROM queued
