-- uses: stored_placements
WITH baskets AS (
    SELECT semester_year_id, course_id, count(*) OVER (PARTITION BY course_id) AS baskets
    FROM stored_placements WHERE course_id IS NOT NULL GROUP BY semester_year_id, course_id
)
SELECT a.course_id AS course_a, b.course_id AS course_b, count(*) AS together,
    a.baskets AS baskets_a, b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT semester_year_id) FROM baskets)
        / (a.baskets * b.baskets) AS lift
FROM baskets a JOIN baskets b USING (semester_year_id)
WHERE a.course_id < b.course_id
GROUP BY a.course_id, b.course_id, a.baskets, b.baskets HAVING together >= 3
