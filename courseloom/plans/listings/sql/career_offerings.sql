SELECT first_name, last_name, count(*) AS offerings
FROM db_course_holder JOIN db_staff USING (staff_id)
GROUP BY staff_id, first_name, last_name
