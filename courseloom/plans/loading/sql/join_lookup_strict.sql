-- uses: programmes, semesters
SELECT doc_seq, programme_id, semester_no, min(level_id) AS level_id,
    min(semester_id) AS semester_id
FROM semesters JOIN db_level USING (level_name) JOIN db_semester USING (programme_id, semester_no)
WHERE doc_seq NOT IN (
    SELECT doc_seq FROM programmes ANTI JOIN db_level USING (level_name)
    UNION SELECT doc_seq FROM semesters ANTI JOIN db_semester USING (programme_id, semester_no)
)
GROUP BY doc_seq, id, programme_id, semester_no
