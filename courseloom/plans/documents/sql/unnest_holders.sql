-- uses: placements, holder_entries
SELECT doc_seq, placement_no, holder_no, academic_year, course_id, holder_key,
    staff_id, first_name, last_name, title, teaching_title
FROM placements JOIN holder_entries USING (doc_seq, id)
