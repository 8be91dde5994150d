-- uses: placements
SELECT academic_year, course_id, doc_seq, placement_no, programme_id, semester_no
FROM placements WHERE mandatory
QUALIFY row_number() OVER (PARTITION BY academic_year, course_id ORDER BY doc_seq, placement_no) = 1
