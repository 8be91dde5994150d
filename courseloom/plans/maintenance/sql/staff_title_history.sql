-- uses: unnest_holders
WITH yearly AS (
    SELECT staff_id, academic_year,
        last([last_name, teaching_title] ORDER BY doc_seq, placement_no, holder_no) AS state
    FROM unnest_holders WHERE staff_id IS NOT NULL GROUP BY ALL
), starts AS (
    SELECT * FROM yearly
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY staff_id ORDER BY academic_year)
)
SELECT staff_id, academic_year AS from_year,
    lead(academic_year) OVER (PARTITION BY staff_id ORDER BY academic_year) AS until_year,
    state[1] AS last_name, state[2] AS teaching_title
FROM starts
