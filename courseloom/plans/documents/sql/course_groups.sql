-- uses: objects, semesters
SELECT s.* EXCLUDE (id), g.id, g.group_id, k.key = 'obvezni' AS mandatory,
    (row_number() OVER (PARTITION BY s.doc_seq ORDER BY s.id, k.key DESC, g.id))::INT AS group_no
FROM semesters s
JOIN objects k ON k.doc_seq = s.doc_seq AND k.parent = s.id AND k.key IN ('obvezni', 'izborni')
JOIN objects g ON g.doc_seq = k.doc_seq AND g.parent = k.id
