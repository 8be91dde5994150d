SELECT course_id, course_name, ects FROM db_course
