-- uses: course_records
SELECT *, count(*) OVER same_key AS copies, min(position) OVER same_key AS first_seen
FROM course_records
WINDOW same_key AS (PARTITION BY academic_year, course_key)
QUALIFY position = max(position) OVER same_key
