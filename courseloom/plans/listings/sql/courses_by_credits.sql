SELECT course_id, course_name, ects,
    row_number() OVER (ORDER BY ects DESC NULLS LAST, course_id) AS row_no
FROM db_course
