-- The holders of any object, which is named by doc_seq and id.
-- uses: objects
SELECT l.doc_seq, l.parent AS id, h.id AS holder_id, h.key AS holder_key,
    (row_number() OVER (PARTITION BY l.doc_seq, l.id ORDER BY h.id))::INT AS holder_no,
    h.staff_id, h.first_name, h.last_name, h.title, h.teaching_title
FROM objects l JOIN objects h ON h.doc_seq = l.doc_seq AND h.parent = l.id
WHERE l.key = 'nositelji'
