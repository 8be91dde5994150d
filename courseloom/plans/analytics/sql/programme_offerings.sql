-- uses: stored_placements
SELECT DISTINCT programme_id, academic_year, course_year_id, course_id, course_name,
    erasmus_students
FROM stored_placements SEMI JOIN db_course_year USING (course_year_id)
WHERE programme_id IS NOT NULL AND academic_year IS NOT NULL
