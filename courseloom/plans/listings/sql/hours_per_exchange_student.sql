-- uses: offering_totals
SELECT course_year_id, erasmus_students, hours AS total_hours,
    hours / nullif(erasmus_students, 0) AS hours_per_student
FROM offering_totals
