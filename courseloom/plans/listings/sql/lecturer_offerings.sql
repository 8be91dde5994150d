-- uses: holdings
SELECT staff_id, first_name, last_name, course_year_id, course_id
FROM holdings WHERE academic_year = 2023
