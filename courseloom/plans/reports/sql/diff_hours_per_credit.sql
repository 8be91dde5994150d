-- uses: offering_totals, doc_hours_per_credit
WITH stored AS (
    SELECT course_id, ects::DOUBLE AS sql_ects, sum(hours)::BIGINT AS sql_hours
    FROM offering_totals WHERE academic_year = 2023 AND course_id IS NOT NULL GROUP BY ALL
), delivered AS (
    SELECT course_id, ects AS json_ects, total_hours AS json_hours
    FROM doc_hours_per_credit WHERE academic_year = 2023 AND course_id IS NOT NULL
)
SELECT course_id,
    CASE WHEN delivered.course_id IS NULL THEN 'sql_only'
        WHEN stored.course_id IS NULL THEN 'json_only' ELSE 'different' END AS status,
    sql_ects, json_ects, sql_hours, json_hours
FROM stored FULL JOIN delivered USING (course_id)
WHERE status <> 'different'
    OR sql_ects IS DISTINCT FROM json_ects OR sql_hours IS DISTINCT FROM json_hours
