-- uses: semesters
SELECT *, row_number() OVER (ORDER BY programme_id, semester_no) + (
    SELECT coalesce(max(semester_id), 0)
    FROM (FROM db_semester UNION ALL BY NAME FROM db_semester_year)
) AS semester_id
FROM (
    SELECT programme_id, semester_no FROM semesters
    EXCEPT SELECT programme_id, semester_no FROM db_semester
)
WHERE programme_id IS NOT NULL AND semester_no IS NOT NULL
