SELECT course_year_id, count(*) AS placements,
    row_number() OVER (ORDER BY count(*) DESC, course_year_id) AS row_no
FROM db_semester_course GROUP BY course_year_id
