-- uses: nodes
SELECT academic_year, bool_and(is_new) AS is_new FROM (
    SELECT academic_year, true AS is_new FROM nodes WHERE depth = 0
    UNION SELECT academic_year, false FROM db_course_year
    UNION SELECT academic_year, false FROM db_semester_year
)
WHERE academic_year IS NOT NULL
GROUP BY ALL
