WITH RECURSIVE holders AS (
    SELECT * FROM db_course_holder SEMI JOIN db_staff USING (staff_id)
), links AS (
    SELECT DISTINCT a.staff_id, b.staff_id AS colleague
    FROM holders a JOIN holders b USING (course_year_id) WHERE a.staff_id <> b.staff_id
), labels(staff_id, group_id) USING KEY (staff_id) AS (
    SELECT staff_id, staff_id FROM db_staff
    UNION ALL
    SELECT colleague, min(changed.group_id)
    FROM labels changed
    JOIN links USING (staff_id)
    JOIN recurring.labels known ON known.staff_id = colleague
    WHERE changed.group_id < known.group_id
    GROUP BY colleague
)
SELECT staff_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    count(colleague) AS colleagues
FROM labels LEFT JOIN links USING (staff_id)
GROUP BY staff_id, group_id
