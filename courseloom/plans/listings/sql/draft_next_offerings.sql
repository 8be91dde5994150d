SELECT 2024 AS academic_year, course_id
FROM db_course_year o WHERE o.academic_year = 2023 AND course_id IS NOT NULL
EXCEPT SELECT academic_year, course_id FROM db_course_year
