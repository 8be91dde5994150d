-- uses: objects
SELECT p.academic_year, p.doc_seq, p.id, i.id AS info_id,
    (row_number() OVER (PARTITION BY p.doc_seq ORDER BY p.id))::INT AS programme_no,
    i.isvu AS programme_id, i.programme_name, i.acronym, i.module_name, i.level_name
FROM objects p LEFT JOIN objects i ON i.doc_seq = p.doc_seq AND i.parent = p.id AND i.key = 'Info'
WHERE p.depth = 2 AND NOT p.in_array
