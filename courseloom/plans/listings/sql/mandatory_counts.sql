-- uses: placements
SELECT academic_year, course_id, count(*) AS placements, count(*) FILTER (mandatory) AS as_mandatory
FROM placements GROUP BY ALL
