-- uses: semesters
SELECT academic_year, doc_seq, semester_seq, programme_id, semester_no FROM semesters
