-- uses: placements, hour_entries
SELECT doc_seq, placement_no, type_acronym, academic_year, course_id, contact_hours
FROM placements JOIN hour_entries USING (doc_seq, id)
