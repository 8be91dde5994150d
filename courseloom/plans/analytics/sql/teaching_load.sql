-- uses: offering_totals
WITH shares AS (
    SELECT *, count(*) OVER (PARTITION BY course_year_id) AS holders
    FROM db_course_holder JOIN offering_totals USING (course_year_id)
    WHERE academic_year IS NOT NULL
)
SELECT staff_id, academic_year, count(holders) AS offerings,
    count(*) FILTER (holders = 1) AS sole_offerings,
    coalesce(sum(hours / holders), 0) AS shared_hours
FROM db_staff LEFT JOIN shares USING (staff_id)
GROUP BY ALL
