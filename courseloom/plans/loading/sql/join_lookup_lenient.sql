-- uses: placements, canonical_semesters
SELECT doc_seq, placement_no, min(course_year_id) AS course_year_id, semester_id,
    min(semester_year_id) AS semester_year_id, mandatory
FROM placements
JOIN db_course_year USING (course_id, academic_year)
JOIN canonical_semesters USING (programme_id, semester_no)
JOIN db_semester_year USING (semester_id, academic_year)
GROUP BY ALL
