-- uses: placements
SELECT academic_year, programme_id, semester_no, course_id,
    first(mandatory ORDER BY doc_seq, placement_no) AS mandatory
FROM placements
WHERE programme_id IS NOT NULL AND semester_no IS NOT NULL AND course_id IS NOT NULL
GROUP BY ALL
