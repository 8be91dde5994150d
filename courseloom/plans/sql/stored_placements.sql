-- Every stored placement with all that its references lead to.
SELECT course_year_id, semester_year_id, mandatory, taught.academic_year, programme_id, semester_no,
    course_id, erasmus_students, course_name, ects, programme_name, acronym, module_name, level_name
FROM db_semester_course
LEFT JOIN db_semester_year taught USING (semester_year_id)
LEFT JOIN db_semester USING (semester_id)
LEFT JOIN db_programme USING (programme_id)
LEFT JOIN db_level USING (level_id)
LEFT JOIN db_course_year USING (course_year_id)
LEFT JOIN db_course USING (course_id)
