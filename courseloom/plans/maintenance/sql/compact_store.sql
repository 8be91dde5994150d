WITH known_years AS (
    SELECT academic_year FROM db_course_year UNION SELECT academic_year FROM db_semester_year
), filed (table_name, academic_year) AS (
    SELECT 'course_year', academic_year FROM db_course_year
    UNION ALL SELECT 'semester_year', academic_year FROM db_semester_year
    UNION ALL SELECT 'course_hours', academic_year
        FROM db_course_hours LEFT JOIN db_course_year USING (course_year_id)
    UNION ALL SELECT 'course_holder', academic_year
        FROM db_course_holder LEFT JOIN db_course_year USING (course_year_id)
    UNION ALL SELECT 'semester_course', academic_year
        FROM db_semester_course LEFT JOIN db_semester_year USING (semester_year_id)
    UNION ALL SELECT 'academic_year', NULL FROM known_years WHERE academic_year IS NOT NULL
    UNION ALL SELECT 'teaching_type', NULL FROM db_course_hours GROUP BY type_acronym
    UNION ALL SELECT 'level', NULL FROM db_level
    UNION ALL SELECT 'programme', NULL FROM db_programme
    UNION ALL SELECT 'semester', NULL FROM db_semester
    UNION ALL SELECT 'course', NULL FROM db_course
    UNION ALL SELECT 'staff', NULL FROM db_staff
)
SELECT table_name, academic_year, count(*) AS row_count FROM filed GROUP BY ALL
