-- uses: delivered_offerings
SELECT academic_year, course_id, erasmus_students,
    row_number() OVER (ORDER BY academic_year, course_id) + (
        SELECT coalesce(max(course_year_id), 0) FROM (
            FROM db_course_year UNION ALL BY NAME FROM db_course_hours
            UNION ALL BY NAME FROM db_course_holder UNION ALL BY NAME FROM db_semester_course
        )
    ) AS course_year_id
FROM delivered_offerings ANTI JOIN db_course_year USING (academic_year, course_id)
