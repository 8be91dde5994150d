-- uses: course_records
WITH RECURSIVE ties AS (
    SELECT DISTINCT course_id, course_key FROM course_records WHERE course_id IS NOT NULL
), labels(course_id, group_id) USING KEY (course_id) AS (
    SELECT DISTINCT course_id, course_id FROM ties
    UNION ALL
    SELECT other.course_id, min(changed.group_id)
    FROM labels changed
    JOIN ties own ON own.course_id = changed.course_id
    JOIN ties other ON other.course_key = own.course_key
    JOIN recurring.labels known ON known.course_id = other.course_id
    WHERE changed.group_id < known.group_id
    GROUP BY other.course_id
), sizes AS (
    SELECT group_id, count(DISTINCT course_id) AS group_courses,
        count(DISTINCT course_key) AS group_keys
    FROM labels JOIN ties USING (course_id) GROUP BY group_id
)
SELECT course_id, group_id, group_courses, group_keys FROM labels JOIN sizes USING (group_id)
