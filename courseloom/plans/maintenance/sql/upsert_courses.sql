-- uses: delivered_offerings
WITH newest AS (
    SELECT * FROM delivered_offerings
    QUALIFY academic_year = max(academic_year) OVER (PARTITION BY course_id)
)
SELECT course_id, n.course_code, n.course_name, n.ects,
    CASE WHEN s.course_id IS NULL THEN 'inserted'
        WHEN (n.course_code, n.course_name, n.ects)
            IS DISTINCT FROM (s.course_code, s.course_name, s.ects) THEN 'updated'
        ELSE 'unchanged' END AS outcome,
    academic_year AS source_year
FROM newest n LEFT JOIN db_course s USING (course_id)
UNION ALL
SELECT *, 'unchanged', NULL FROM db_course ANTI JOIN newest USING (course_id)
