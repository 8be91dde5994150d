-- uses: offering_totals
SELECT academic_year, course_id, sum(hours)::BIGINT AS total_hours,
    (total_hours - lag(total_hours) OVER years) / nullif(lag(total_hours) OVER years, 0) * 100
        AS pct_change
FROM offering_totals WHERE academic_year IS NOT NULL AND course_id IS NOT NULL
GROUP BY academic_year, course_id
WINDOW years AS (PARTITION BY course_id ORDER BY academic_year)
