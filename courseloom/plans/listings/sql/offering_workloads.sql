-- Decimals divide as doubles here, so the ratio is rounded in whole millionths.
-- uses: offering_totals
SELECT course_year_id, ects, hours AS total_hours,
    (round(hours * 10000000 / nullif((ects * 10)::INT, 0))::BIGINT * 0.000001)::DECIMAL(27, 6)
        AS hours_per_ects
FROM offering_totals
