-- uses: semesters
SELECT *, row_number() OVER (ORDER BY programme_id, semester_no, academic_year) + (
    SELECT coalesce(max(semester_year_id), 0)
    FROM (FROM db_semester_year UNION ALL BY NAME FROM db_semester_course)
) AS semester_year_id
FROM (
    SELECT academic_year, programme_id, semester_no FROM semesters
    EXCEPT
    SELECT academic_year, programme_id, semester_no
    FROM db_semester_year JOIN db_semester USING (semester_id)
)
WHERE programme_id IS NOT NULL AND semester_no IS NOT NULL
