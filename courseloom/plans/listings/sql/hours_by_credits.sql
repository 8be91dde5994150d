-- uses: offering_totals
SELECT academic_year, ects, count(*) AS offerings, sum(hours)::BIGINT AS total_hours
FROM offering_totals GROUP BY ALL
