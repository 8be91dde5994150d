-- uses: delivered_offerings
SELECT course_id, course_code, course_name, ects FROM delivered_offerings
QUALIFY row_number() OVER (PARTITION BY course_id ORDER BY academic_year) = 1
