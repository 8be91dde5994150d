-- uses: holdings, doc_courses_per_holder
SELECT staff_id, sum(stored)::BIGINT AS sql_count, sum(delivered)::BIGINT AS json_count FROM (
    SELECT academic_year, staff_id, 1 AS stored, 0 AS delivered FROM holdings
    UNION ALL SELECT academic_year, staff_id, 0, course_count FROM doc_courses_per_holder
)
WHERE academic_year = 2023 AND staff_id IS NOT NULL
GROUP BY staff_id HAVING sql_count <> json_count
