-- uses: checked_nodes, nodes, placements, hour_entries
WITH widths(role, key, width) AS (VALUES
    ('info', 'studij', 100), ('info', 'modul', 100), ('info', 'razina', 100),
    ('info', 'akronim', 20),
    ('course', 'naziv', 100), ('course', 'PMkod', 10),
    ('holder', 'firstName', 100), ('holder', 'lastName', 100),
    ('holder', 'title', 50), ('holder', 'teachingTitle', 50)
), verdicts AS (
    SELECT c.doc_seq, if(c.role = 'info', 'Info.', '') || n.key AS field_name, text AS value_text,
        CASE WHEN length(text) > width THEN 'too_long'
            WHEN n.key = 'ISVU' AND c.role IN ('info', 'course') AND as_id IS NULL
                OR n.key = 'userID' AND c.role = 'holder' AND as_id IS NULL
                OR n.key = 'semester' AND c.role = 'semester' AND as_count IS NULL
                OR n.key = 'erasmus' AND c.role = 'course' AND as_count IS NULL
                OR n.key = 'ECTS' AND c.role = 'course' AND as_credits IS NULL THEN 'unreadable'
        END AS problem
    FROM checked_nodes c
    JOIN nodes n ON n.doc_seq = c.doc_seq AND n.parent = c.id
    LEFT JOIN widths w ON w.role = c.role AND w.key = n.key
    UNION ALL
    SELECT doc_seq, 'satnica.key', type_acronym, 'too_long'
    FROM placements JOIN hour_entries USING (doc_seq, id) WHERE length(type_acronym) > 5
    UNION ALL
    SELECT doc_seq, 'satnica.value', hours_text, 'unreadable'
    FROM placements JOIN hour_entries USING (doc_seq, id) WHERE contact_hours IS NULL
)
SELECT *, count(*) AS occurrences FROM verdicts
WHERE value_text IS NOT NULL AND problem IS NOT NULL
GROUP BY ALL
