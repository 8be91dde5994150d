SELECT course_year_id, academic_year, course_id, type_acronym, contact_hours
FROM db_course_year LEFT JOIN db_course_hours USING (course_year_id)
