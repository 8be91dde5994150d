-- uses: stored_placements
SELECT course_year_id, semester_year_id, academic_year, programme_id, semester_no, course_id,
    mandatory, course_name, ects, programme_name, module_name, level_name
FROM stored_placements
