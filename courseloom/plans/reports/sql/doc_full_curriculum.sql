-- uses: placements
SELECT academic_year,
    row_number() OVER (
        PARTITION BY academic_year
        ORDER BY programme_name NULLS FIRST, semester_no NULLS FIRST, mandatory DESC,
            doc_seq, placement_no
    ) AS row_no,
    semester_no, course_name, ects, mandatory, programme_name
FROM placements
