-- uses: objects, course_groups
SELECT g.* EXCLUDE (id), c.id, c.key AS course_key, c.isvu AS course_id, c.subject_id,
    c.course_code, c.course_name, c.ects, c.erasmus_students,
    (row_number() OVER (PARTITION BY g.doc_seq ORDER BY g.group_no, c.id))::INT AS placement_no
FROM course_groups g
JOIN objects l ON l.doc_seq = g.doc_seq AND l.parent = g.id AND l.key = 'predmeti'
JOIN objects c ON c.doc_seq = l.doc_seq AND c.parent = l.id
