-- The courses whose credits are predicted.
-- uses: offering_totals
WITH latest AS (
    SELECT * FROM offering_totals SEMI JOIN db_course USING (course_id)
    WHERE academic_year IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY course_id ORDER BY academic_year DESC, course_year_id
    ) = 1
)
SELECT course_id,
    CASE WHEN ects IS NULL THEN 'unlabelled' WHEN course_id % 5 = 0 THEN 'test' ELSE 'train' END
        AS data_split,
    hours AS total_hours, ects
FROM latest WHERE hours > 0
