-- uses: load_academic_year, load_level, new_teaching_types, load_programme, load_semester
-- uses: load_semester_year, load_course, load_course_year, load_staff, load_course_hours
-- uses: load_course_holder, load_semester_course
SELECT *, rows_before + rows_added AS rows_after FROM (
    SELECT 'academic_year', count(*) FILTER (NOT is_new), count(*) FILTER (is_new)
    FROM load_academic_year
    UNION ALL SELECT 'level', count(*), (SELECT count(*) FROM load_level) FROM db_level
    UNION ALL
    SELECT 'teaching_type', count(DISTINCT type_acronym), (SELECT count(*) FROM new_teaching_types)
    FROM db_course_hours
    UNION ALL SELECT 'programme', count(*), (SELECT count(*) FROM load_programme) FROM db_programme
    UNION ALL SELECT 'semester', count(*), (SELECT count(*) FROM load_semester) FROM db_semester
    UNION ALL SELECT 'semester_year', count(*), (SELECT count(*) FROM load_semester_year)
    FROM db_semester_year
    UNION ALL SELECT 'course', count(*), (SELECT count(*) FROM load_course) FROM db_course
    UNION ALL SELECT 'course_year', count(*), (SELECT count(*) FROM load_course_year)
    FROM db_course_year
    UNION ALL SELECT 'staff', count(*), (SELECT count(*) FROM load_staff) FROM db_staff
    UNION ALL SELECT 'course_hours', count(*), (SELECT count(*) FROM load_course_hours)
    FROM db_course_hours
    UNION ALL SELECT 'course_holder', count(*), (SELECT count(*) FROM load_course_holder)
    FROM db_course_holder
    UNION ALL SELECT 'semester_course', count(*), (SELECT count(*) FROM load_semester_course)
    FROM db_semester_course
) counts(table_name, rows_before, rows_added)
