-- uses: placements, holder_entries
SELECT coalesce(academic_year::VARCHAR, 'all') AS scope,
    count(DISTINCT (doc_seq, id)) AS placements,
    count(DISTINCT programme_id) AS programmes, count(DISTINCT course_id) AS courses,
    count(DISTINCT staff_id) AS lecturers
FROM placements LEFT JOIN holder_entries USING (doc_seq, id)
GROUP BY ROLLUP (academic_year)
