-- Every stored holder row whose lecturer and offering exist.
SELECT *
FROM db_course_holder
JOIN db_staff USING (staff_id)
JOIN db_course_year USING (course_year_id)
LEFT JOIN db_course USING (course_id)
