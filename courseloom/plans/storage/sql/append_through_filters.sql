-- uses: stored_placements, placements
SELECT academic_year, programme_id, semester_no, course_id, NULL::BIGINT AS doc_seq
FROM stored_placements
UNION ALL
SELECT academic_year, programme_id, semester_no, course_id, doc_seq
FROM placements p
ANTI JOIN stored_placements s
    ON s.academic_year = p.academic_year
    AND s.programme_id IS NOT DISTINCT FROM p.programme_id
    AND s.semester_no IS NOT DISTINCT FROM p.semester_no
    AND s.course_id IS NOT DISTINCT FROM p.course_id
