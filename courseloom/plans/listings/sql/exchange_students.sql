-- uses: placements
SELECT academic_year, doc_seq, placement_no, course_id,
    coalesce(p.erasmus_students, 0) AS erasmus_students, p.erasmus_students IS NOT NULL AS is_stated
FROM placements p
