WITH semester_ids AS (
    SELECT semester_id, min(semester_id) OVER (PARTITION BY programme_id, semester_no) AS kept
    FROM db_semester WHERE programme_id IS NOT NULL AND semester_no IS NOT NULL
), survivors (table_name, merged_id, survivor) AS (
    SELECT 'level', level_id, min(level_id) OVER (PARTITION BY level_name)
    FROM db_level WHERE level_name IS NOT NULL
    UNION ALL
    SELECT 'semester', semester_id, kept FROM semester_ids
    UNION ALL
    SELECT 'semester_year', semester_year_id,
        min(semester_year_id) OVER (PARTITION BY coalesce(kept, semester_id), academic_year)
    FROM db_semester_year LEFT JOIN semester_ids USING (semester_id)
    WHERE semester_id IS NOT NULL AND academic_year IS NOT NULL
    UNION ALL
    SELECT 'course_year', course_year_id,
        min(course_year_id) OVER (PARTITION BY course_id, academic_year)
    FROM db_course_year WHERE course_id IS NOT NULL AND academic_year IS NOT NULL
)
SELECT * FROM survivors WHERE merged_id <> survivor
