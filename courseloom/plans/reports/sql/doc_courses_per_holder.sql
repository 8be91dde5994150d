-- uses: indexed_courses, holder_entries
SELECT academic_year,
    row_number() OVER (
        PARTITION BY academic_year ORDER BY count(*) DESC, min([first_seen, holder_no])
    ) AS row_no,
    staff_id,
    last(first_name ORDER BY first_seen, holder_no) AS first_name,
    last(last_name ORDER BY first_seen, holder_no) AS last_name,
    count(*) AS course_count
FROM indexed_courses JOIN holder_entries USING (doc_seq, id)
GROUP BY academic_year, staff_id
