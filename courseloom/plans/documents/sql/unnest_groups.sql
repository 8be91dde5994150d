-- uses: course_groups
SELECT academic_year, doc_seq, group_no, programme_id, semester_no, mandatory, group_id
FROM course_groups
