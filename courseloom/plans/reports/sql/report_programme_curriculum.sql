-- uses: stored_placements
SELECT course_name, ects, semester_no, mandatory
FROM stored_placements WHERE academic_year = 2023 AND acronym = 'PD-I'
