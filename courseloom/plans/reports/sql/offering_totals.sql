-- Every stored offering with its course and its hours.
SELECT * FROM db_course_year
LEFT JOIN db_course USING (course_id)
LEFT JOIN (
    SELECT course_year_id, sum(contact_hours)::BIGINT AS hours FROM db_course_hours GROUP BY ALL
) USING (course_year_id)
