-- uses: programme_offerings
WITH sets AS (
    SELECT academic_year, programme_id, course_id,
        count(*) OVER (PARTITION BY academic_year, programme_id) AS size
    FROM programme_offerings WHERE course_id IS NOT NULL
    GROUP BY academic_year, programme_id, course_id
)
SELECT academic_year, a.programme_id AS programme_a, b.programme_id AS programme_b,
    count(*) AS shared_courses, count(*) / (a.size + b.size - count(*)) AS similarity
FROM sets a JOIN sets b USING (academic_year, course_id)
WHERE a.programme_id < b.programme_id
GROUP BY academic_year, a.programme_id, b.programme_id, a.size, b.size HAVING similarity >= 0.5
