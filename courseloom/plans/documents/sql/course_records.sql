-- uses: members, objects
SELECT o.academic_year, doc_seq, id, o.key AS course_key, isvu AS course_id, course_name,
    unrounded_ects, row_number() OVER (ORDER BY doc_seq, id) AS position
FROM members m JOIN objects o USING (doc_seq, id)
WHERE under_key = 'predmeti' AND NOT owner_in_courses
