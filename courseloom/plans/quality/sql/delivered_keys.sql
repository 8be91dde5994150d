-- uses: programmes, semesters, placements
SELECT doc_seq, 'programme' AS table_name, academic_year, programme_id, NULL::INT AS semester_no,
    NULL::BIGINT AS course_id, programme_id IS NULL AS incomplete
FROM programmes
UNION ALL
SELECT doc_seq, 'semester', academic_year, programme_id, semester_no, NULL,
    programme_id IS NULL OR semester_no IS NULL
FROM semesters
UNION ALL
SELECT doc_seq, 'semester_course', academic_year, programme_id, semester_no, course_id,
    programme_id IS NULL OR semester_no IS NULL OR course_id IS NULL
FROM placements
