-- uses: placements
SELECT academic_year,
    row_number() OVER (
        PARTITION BY academic_year
        ORDER BY semester_no NULLS FIRST, mandatory DESC, doc_seq, placement_no
    ) AS row_no,
    semester_no, course_name, ects, mandatory
FROM placements WHERE acronym = 'PD-I'
