-- uses: load_course_year, load_course_hours, load_course_holder, load_semester_course
WITH counted(academic_year, kind, hours) AS (
    SELECT academic_year, 'offering', 0 FROM db_course_year
    UNION ALL SELECT academic_year, 'offering', 0 FROM load_course_year
    UNION ALL SELECT academic_year, 'hour', contact_hours
    FROM db_course_hours JOIN db_course_year USING (course_year_id)
    UNION ALL SELECT academic_year, 'hour', contact_hours FROM load_course_hours
    UNION ALL SELECT academic_year, 'holder', 0
    FROM db_course_holder JOIN db_course_year USING (course_year_id)
    UNION ALL SELECT academic_year, 'holder', 0 FROM load_course_holder
    UNION ALL SELECT academic_year, 'placement', 0
    FROM db_semester_course JOIN db_course_year USING (course_year_id)
    UNION ALL SELECT academic_year, 'placement', 0 FROM load_semester_course
)
SELECT academic_year,
    count(*) FILTER (kind = 'offering') AS offering_rows,
    count(*) FILTER (kind = 'hour') AS hour_rows,
    count(*) FILTER (kind = 'holder') AS holder_rows,
    count(*) FILTER (kind = 'placement') AS placement_rows,
    sum(hours)::BIGINT AS total_hours
FROM counted GROUP BY academic_year
