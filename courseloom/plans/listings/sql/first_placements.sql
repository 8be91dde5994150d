-- uses: delivered_offerings
SELECT academic_year, course_id, course_code, course_name, ects FROM delivered_offerings
