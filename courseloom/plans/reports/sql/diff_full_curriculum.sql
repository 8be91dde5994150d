-- uses: report_full_curriculum, doc_full_curriculum
WITH stored AS (
    SELECT programme_name, semester_no, course_name, ects, mandatory FROM report_full_curriculum
), delivered AS (
    SELECT programme_name, semester_no, course_name, ects, mandatory
    FROM doc_full_curriculum WHERE academic_year = 2023
)
SELECT 'sql' AS side, * FROM (FROM stored EXCEPT ALL FROM delivered)
UNION ALL SELECT 'json', * FROM (FROM delivered EXCEPT ALL FROM stored)
