-- uses: programmes, placements, stored_placements
WITH newest AS (
    SELECT programme_id, max(doc_seq) AS doc_seq
    FROM programmes WHERE academic_year = 2023 GROUP BY ALL
), delivered AS (
    SELECT programme_id, semester_no, course_id, bool_or(mandatory) AS mandatory
    FROM placements JOIN newest USING (programme_id, doc_seq) GROUP BY ALL
), stored AS (
    SELECT programme_id, semester_no, course_id, bool_or(mandatory IS TRUE) AS was_mandatory
    FROM stored_placements JOIN newest USING (programme_id) WHERE academic_year = 2023 GROUP BY ALL
)
SELECT programme_id, semester_no, course_id,
    CASE WHEN was_mandatory IS NULL THEN 'insert' WHEN mandatory IS NULL THEN 'delete'
        ELSE 'update' END AS operation,
    mandatory
FROM delivered FULL JOIN stored USING (programme_id, semester_no, course_id)
WHERE mandatory IS DISTINCT FROM was_mandatory AND semester_no IS NOT NULL AND course_id IS NOT NULL
