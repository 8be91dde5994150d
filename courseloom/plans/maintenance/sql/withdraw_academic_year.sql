WITH offerings AS (
    SELECT *, academic_year IS NOT DISTINCT FROM 2023 AS gone FROM db_course_year
), taught AS (
    SELECT *, academic_year IS NOT DISTINCT FROM 2023 AS gone FROM db_semester_year
), links AS (
    SELECT *, coalesce(
        course_year_id IN (SELECT course_year_id FROM offerings WHERE gone)
        OR semester_year_id IN (SELECT semester_year_id FROM taught WHERE gone), false
    ) AS gone
    FROM (
        SELECT 'db_course_hours' AS table_name, *, type_acronym AS key_part FROM db_course_hours
        UNION ALL BY NAME
        SELECT 'db_course_holder' AS table_name, *, staff_id::TEXT AS key_part FROM db_course_holder
        UNION ALL BY NAME
        SELECT 'db_semester_course' AS table_name, *, semester_year_id::TEXT AS key_part
        FROM db_semester_course
    )
), semesters AS (
    SELECT s.*, coalesce(bool_and(gone), false) AS gone
    FROM db_semester s LEFT JOIN taught USING (semester_id) GROUP BY ALL
), programmes AS (
    SELECT p.*, coalesce(bool_and(gone), false) AS gone
    FROM db_programme p LEFT JOIN semesters USING (programme_id) GROUP BY ALL
)
SELECT table_name, course_year_id AS row_id, key_part, 'dependent' AS reason FROM links WHERE gone
UNION SELECT 'db_course_year', course_year_id, NULL, 'year' FROM offerings WHERE gone
UNION SELECT 'db_semester_year', semester_year_id, NULL, 'year' FROM taught WHERE gone
UNION SELECT 'db_semester', semester_id, NULL, 'unused' FROM semesters WHERE gone
UNION SELECT 'db_programme', programme_id, NULL, 'unused' FROM programmes WHERE gone
UNION SELECT 'db_level', level_id, NULL, 'unused'
FROM db_level JOIN programmes USING (level_id) GROUP BY level_id HAVING bool_and(gone)
UNION SELECT 'db_course', course_id, NULL, 'unused'
FROM db_course JOIN offerings USING (course_id) GROUP BY course_id HAVING bool_and(gone)
UNION SELECT 'db_staff', staff_id, NULL, 'unused'
FROM db_staff JOIN links USING (staff_id) GROUP BY staff_id HAVING bool_and(gone)
