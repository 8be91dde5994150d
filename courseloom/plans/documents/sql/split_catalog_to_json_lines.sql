-- uses: members, programmes
SELECT doc_seq, (row_number() OVER (PARTITION BY doc_seq ORDER BY id))::INT AS entry_no,
    m.academic_year, under_key AS section_key, key AS programme_key, programme_id,
    CASE WHEN kind = 'object' THEN len(json_keys(value))::INT END AS child_count,
    CASE WHEN kind <> 'null' THEN value::VARCHAR END AS programme_json
FROM members m LEFT JOIN programmes USING (doc_seq, id)
WHERE depth = 2
