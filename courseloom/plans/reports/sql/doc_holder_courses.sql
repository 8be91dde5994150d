-- uses: indexed_courses, holder_entries
SELECT academic_year,
    row_number() OVER (PARTITION BY academic_year ORDER BY min(first_seen)) AS row_no,
    course_id, first(course_name ORDER BY first_seen) AS course_name
FROM indexed_courses JOIN holder_entries USING (doc_seq, id)
WHERE last_name = 'Vrelundić'
GROUP BY academic_year, course_id
