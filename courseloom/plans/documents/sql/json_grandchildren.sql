-- uses: members
SELECT academic_year, doc_seq,
    (row_number() OVER (PARTITION BY doc_seq ORDER BY id))::INT AS entry_no,
    under_key AS section_key, key AS programme_key, kind AS value_kind
FROM members WHERE depth = 2
