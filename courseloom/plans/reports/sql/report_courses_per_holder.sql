-- uses: holdings
SELECT first_name, last_name, count(*) AS course_count
FROM holdings WHERE academic_year = 2023
GROUP BY staff_id, first_name, last_name
