-- uses: indexed_courses, hour_totals
WITH firsts AS (
    SELECT academic_year, course_id, first_seen, unrounded_ects AS ects,
        if(unreadable, NULL, coalesce(hours, 0)) AS total_hours,
        total_hours / nullif(ects, 0) AS hours_per_ects
    FROM indexed_courses LEFT JOIN hour_totals USING (doc_seq, id)
    QUALIFY row_number() OVER (PARTITION BY academic_year, course_id ORDER BY first_seen) = 1
)
SELECT academic_year,
    row_number() OVER (
        PARTITION BY academic_year ORDER BY hours_per_ects DESC NULLS LAST, first_seen
    ) AS row_no,
    course_id, ects, total_hours, hours_per_ects
FROM firsts
