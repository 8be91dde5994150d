SELECT *, count(*) AS row_count FROM (
    SELECT 'db_programme', 'level_id', level_id
    FROM db_programme ANTI JOIN db_level USING (level_id)
    UNION ALL SELECT 'db_semester', 'programme_id', programme_id
    FROM db_semester ANTI JOIN db_programme USING (programme_id)
    UNION ALL SELECT 'db_semester_year', 'semester_id', semester_id
    FROM db_semester_year ANTI JOIN db_semester USING (semester_id)
    UNION ALL SELECT 'db_course_year', 'course_id', course_id
    FROM db_course_year ANTI JOIN db_course USING (course_id)
    UNION ALL SELECT 'db_course_hours', 'course_year_id', course_year_id
    FROM db_course_hours ANTI JOIN db_course_year USING (course_year_id)
    UNION ALL SELECT 'db_course_holder', 'course_year_id', course_year_id
    FROM db_course_holder ANTI JOIN db_course_year USING (course_year_id)
    UNION ALL SELECT 'db_course_holder', 'staff_id', staff_id
    FROM db_course_holder ANTI JOIN db_staff USING (staff_id)
    UNION ALL SELECT 'db_semester_course', 'course_year_id', course_year_id
    FROM db_semester_course ANTI JOIN db_course_year USING (course_year_id)
    UNION ALL SELECT 'db_semester_course', 'semester_year_id', semester_year_id
    FROM db_semester_course ANTI JOIN db_semester_year USING (semester_year_id)
) orphans(table_name, column_name, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
