WITH survivors AS (
    SELECT semester_year_id AS original,
        min(semester_year_id) OVER (PARTITION BY semester_id, academic_year) AS survivor
    FROM db_semester_year WHERE semester_id IS NOT NULL AND academic_year IS NOT NULL
)
SELECT course_year_id, coalesce(survivor, p.semester_year_id) AS semester_year_id,
    first(mandatory ORDER BY p.semester_year_id) AS mandatory, count(*) AS source_rows
FROM db_semester_course p LEFT JOIN survivors ON original = p.semester_year_id
GROUP BY 1, 2
