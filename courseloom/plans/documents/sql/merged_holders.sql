-- uses: members, objects
SELECT m.academic_year, m.key, doc_seq, owner, id, value,
    staff_id, first_name, last_name, title, teaching_title
FROM members m LEFT JOIN objects o USING (doc_seq, id)
WHERE under_key = 'nositelji' AND NOT m.in_array
QUALIFY row_number() OVER (
    PARTITION BY m.academic_year, m.key ORDER BY doc_seq DESC, owner DESC
) = 1
