-- uses: offering_totals
SELECT course_year_id, course_id, course_code, course_name
FROM offering_totals WHERE academic_year = 2023 AND ects = 5
