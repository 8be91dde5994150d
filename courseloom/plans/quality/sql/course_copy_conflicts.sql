-- uses: placements, hour_entries, holder_entries
WITH hours AS (
    SELECT doc_seq, id, to_json(list((type_acronym, contact_hours) ORDER BY type_acronym)) AS hours
    FROM hour_entries GROUP BY ALL
), holders AS (
    SELECT doc_seq, id, list(DISTINCT staff_id ORDER BY staff_id) AS holders
    FROM holder_entries WHERE staff_id IS NOT NULL GROUP BY ALL
), fields AS (
    SELECT academic_year, course_id, doc_seq, placement_no,
        unnest(['naziv', 'ECTS', 'satnica', 'nositelji']) AS field_name,
        [unnest([course_name, ects::VARCHAR, hours::VARCHAR, holders::VARCHAR])] AS value
    FROM placements LEFT JOIN hours USING (doc_seq, id) LEFT JOIN holders USING (doc_seq, id)
    WHERE course_id IS NOT NULL
), compared AS (
    SELECT *, first(value) OVER (
        PARTITION BY academic_year, course_id, field_name ORDER BY doc_seq, placement_no
    ) AS first_value
    FROM fields
)
SELECT academic_year, course_id, field_name, count(DISTINCT value) AS variants,
    count(*) AS placements, count(*) FILTER (value IS DISTINCT FROM first_value) AS differing
FROM compared GROUP BY ALL HAVING variants > 1
