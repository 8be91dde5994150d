-- uses: load_course_holder
SELECT academic_year, course_id, staff_id, o.course_year_id IS NULL AS is_orphan
FROM db_course_holder h LEFT JOIN db_course_year o ON o.course_year_id = h.course_year_id
UNION ALL
SELECT academic_year, course_id, staff_id, false FROM load_course_holder
