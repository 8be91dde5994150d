-- The objects whose fields are checked, by their role.
-- uses: programmes, semesters, placements, holder_entries
SELECT doc_seq, info_id AS id, 'info' AS role FROM programmes WHERE info_id IS NOT NULL
UNION ALL SELECT doc_seq, id, 'semester' FROM semesters
UNION ALL SELECT doc_seq, id, 'course' FROM placements
UNION ALL SELECT doc_seq, holder_id, 'holder'
FROM placements JOIN holder_entries USING (doc_seq, id)
