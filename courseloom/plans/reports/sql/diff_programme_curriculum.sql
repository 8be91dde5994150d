-- uses: report_programme_curriculum, doc_programme_curriculum
WITH stored AS (
    SELECT semester_no, course_name, ects, mandatory FROM report_programme_curriculum
), delivered AS (
    SELECT semester_no, course_name, ects, mandatory
    FROM doc_programme_curriculum WHERE academic_year = 2023
)
SELECT 'sql' AS side, * FROM (FROM stored EXCEPT ALL FROM delivered)
UNION ALL SELECT 'json', * FROM (FROM delivered EXCEPT ALL FROM stored)
