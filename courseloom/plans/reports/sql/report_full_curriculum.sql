-- uses: stored_placements
SELECT course_name, ects, semester_no, mandatory, programme_name, module_name, level_name
FROM stored_placements WHERE academic_year = 2023
