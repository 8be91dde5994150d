-- uses: delivered_offerings
SELECT academic_year, course_id,
    row_number() OVER (ORDER BY academic_year, doc_seq, placement_no)
        + (SELECT coalesce(max(course_year_id), 0) FROM db_course_year) AS course_year_id
FROM delivered_offerings ANTI JOIN db_course_year USING (academic_year, course_id)
