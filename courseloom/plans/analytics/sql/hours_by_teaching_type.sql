-- uses: programme_offerings
SELECT programme_id, academic_year, type_acronym, count(*) AS offerings,
    coalesce(sum(contact_hours), 0)::BIGINT AS total_hours,
    total_hours / nullif(sum(total_hours) OVER (PARTITION BY programme_id, academic_year), 0)
        AS hours_share
FROM programme_offerings JOIN db_course_hours USING (course_year_id)
GROUP BY programme_id, academic_year, type_acronym
