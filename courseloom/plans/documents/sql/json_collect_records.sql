-- uses: indexed_courses
SELECT academic_year, course_key,
    row_number() OVER (PARTITION BY academic_year ORDER BY first_seen) AS row_no,
    copies, doc_seq, course_id, course_name
FROM indexed_courses
