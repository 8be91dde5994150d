-- uses: placements, holder_entries
SELECT academic_year, doc_seq, placement_no, programme_id, semester_no, course_id, course_name
FROM placements SEMI JOIN (FROM holder_entries WHERE last_name = 'Vrelundić') USING (doc_seq, id)
