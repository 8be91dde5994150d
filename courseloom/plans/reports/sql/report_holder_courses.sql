-- uses: holdings
SELECT first_name, last_name, course_name
FROM holdings WHERE academic_year = 2023 AND last_name = 'Vrelundić'
