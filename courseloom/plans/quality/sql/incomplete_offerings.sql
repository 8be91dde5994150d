SELECT * FROM (
    SELECT course_year_id, course_id, academic_year,
        course_year_id NOT IN (
            SELECT course_year_id FROM db_course_holder JOIN db_staff USING (staff_id)
        ) AS no_holder,
        course_year_id NOT IN (
            SELECT course_year_id FROM db_course_hours WHERE contact_hours > 0
        ) AS no_hours,
        course_year_id NOT IN (SELECT course_year_id FROM db_semester_course) AS no_placement
    FROM db_course_year
)
WHERE no_holder OR no_hours OR no_placement
