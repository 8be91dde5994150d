-- uses: offering_totals
SELECT course_name, ects, sum(hours)::BIGINT AS total_hours, total_hours / 5 AS hours_per_ects
FROM offering_totals WHERE academic_year = 2023 AND ects = 5
GROUP BY course_name, ects
