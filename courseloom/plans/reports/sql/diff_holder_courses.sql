-- uses: report_holder_courses, doc_holder_courses
SELECT course_name, count(*) FILTER (stored) AS sql_rows, count(*) FILTER (NOT stored) AS json_rows
FROM (
    SELECT course_name, true AS stored FROM report_holder_courses
    UNION ALL SELECT course_name, false FROM doc_holder_courses WHERE academic_year = 2023
)
GROUP BY course_name HAVING sql_rows <> json_rows
