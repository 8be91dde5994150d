-- uses: stored_placements
WITH placed AS (
    SELECT programme_id, academic_year, course_id, min(semester_no) AS semester_no
    FROM stored_placements WHERE semester_no IS NOT NULL AND course_id IS NOT NULL GROUP BY ALL
), earlier AS (
    SELECT * REPLACE (academic_year + 1 AS academic_year) FROM placed
)
SELECT programme_id, academic_year, course_id,
    CASE WHEN earlier.semester_no IS NULL THEN 'added'
        WHEN placed.semester_no IS NULL THEN 'dropped'
        ELSE 'moved' END AS change_kind,
    earlier.semester_no AS old_semester_no, placed.semester_no AS new_semester_no
FROM earlier FULL JOIN placed USING (programme_id, academic_year, course_id)
SEMI JOIN (
    SELECT programme_id, academic_year FROM placed
    INTERSECT SELECT programme_id, academic_year FROM earlier
) USING (programme_id, academic_year)
WHERE earlier.semester_no IS DISTINCT FROM placed.semester_no
