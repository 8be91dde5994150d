-- The stored placements that an export writes. One without a flag is written as elective.
-- uses: stored_placements
SELECT * REPLACE (mandatory IS TRUE AS mandatory) FROM stored_placements
SEMI JOIN db_programme USING (programme_id)
SEMI JOIN db_course USING (course_id)
WHERE academic_year IS NOT NULL AND semester_no IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY academic_year, programme_id, semester_no, course_id
    ORDER BY course_year_id, semester_year_id
) = 1
