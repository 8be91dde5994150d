SELECT links.*, academic_year, course_id, o.course_year_id IS NULL AS is_orphan
FROM (
    SELECT 'course_hours', course_year_id, type_acronym FROM db_course_hours
    UNION ALL SELECT 'course_holder', course_year_id, staff_id::VARCHAR FROM db_course_holder
    UNION ALL
    SELECT 'semester_course', course_year_id, semester_year_id::VARCHAR FROM db_semester_course
) links(table_name, course_year_id, linked_to)
LEFT JOIN db_course_year o ON o.course_year_id = links.course_year_id
