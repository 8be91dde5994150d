-- uses: placements
SELECT doc_seq, placement_no, academic_year, programme_id, semester_no, mandatory, group_id,
    course_key, subject_id, course_id, course_code, course_name, ects, erasmus_students
FROM placements
