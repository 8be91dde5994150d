-- uses: nodes, members, programmes, semesters, delivered_offerings, delivered_placements
-- uses: merged_holders, hour_entries, holder_entries
WITH keys(table_name, academic_year, key) AS (
    SELECT 'academic_year', academic_year, '' FROM nodes WHERE depth = 0
    UNION SELECT 'level', academic_year, text FROM nodes
    WHERE key = 'razina' AND NOT in_array AND kind NOT IN ('object', 'array')
        AND coalesce(length(text), 0) <= 100
    UNION SELECT 'teaching_type', academic_year, key FROM members
    WHERE under_key = 'satnica' AND NOT in_array AND length(key) <= 5
    UNION SELECT 'programme', academic_year, programme_id FROM programmes WHERE programme_id NOTNULL
    UNION SELECT unnest(['semester', 'semester_year']), academic_year,
        programme_id || ' ' || semester_no
    FROM semesters WHERE programme_id NOTNULL AND semester_no NOTNULL
    UNION SELECT unnest(['course', 'course_year']), academic_year, course_id
    FROM delivered_offerings
    UNION SELECT 'staff', academic_year, staff_id FROM merged_holders WHERE staff_id NOTNULL
    UNION SELECT 'course_hours', academic_year, course_id || ' ' || type_acronym
    FROM delivered_offerings JOIN hour_entries USING (doc_seq, id) WHERE length(type_acronym) <= 5
    UNION SELECT 'course_holder', academic_year, course_id || ' ' || staff_id
    FROM delivered_offerings JOIN holder_entries USING (doc_seq, id)
    SEMI JOIN merged_holders USING (academic_year, staff_id)
    UNION SELECT 'semester_course', academic_year,
        concat_ws(' ', programme_id, semester_no, course_id)
    FROM delivered_placements
)
SELECT table_name, count(*) FILTER (academic_year = 2023) AS row_count
FROM unnest([
    'academic_year', 'level', 'teaching_type', 'programme', 'semester', 'semester_year',
    'course', 'course_year', 'staff', 'course_hours', 'course_holder', 'semester_course'
]) names(table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
