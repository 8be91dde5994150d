-- uses: objects, programmes
SELECT p.* EXCLUDE (id, info_id), s.id, s.semester_no,
    (row_number() OVER (PARTITION BY p.doc_seq ORDER BY s.id))::INT AS semester_seq
FROM programmes p JOIN objects s ON s.doc_seq = p.doc_seq AND s.parent = p.id
WHERE regexp_full_match(s.key, '\p{Nd}+')
