-- uses: unnest_semesters, load_semester
SELECT doc_seq, semester_seq, academic_year, programme_id, semester_no,
    min(semester_id) AS semester_id
FROM unnest_semesters
JOIN (FROM db_semester UNION ALL BY NAME FROM load_semester) USING (programme_id, semester_no)
GROUP BY ALL
