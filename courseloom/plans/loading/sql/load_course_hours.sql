-- uses: delivered_offerings, hour_entries
SELECT academic_year, course_id, type_acronym, contact_hours
FROM delivered_offerings JOIN hour_entries USING (doc_seq, id)
ANTI JOIN (FROM db_course_hours JOIN db_course_year USING (course_year_id))
    USING (academic_year, course_id, type_acronym)
WHERE length(type_acronym) <= 5
