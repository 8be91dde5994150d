-- uses: placements, hour_totals
SELECT academic_year, doc_seq, placement_no, course_id,
    if(unreadable, NULL, coalesce(hours, 0)) AS total_hours
FROM placements LEFT JOIN hour_totals USING (doc_seq, id)
