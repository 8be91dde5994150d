-- uses: nodes
SELECT academic_year, key AS entry_key, doc_seq,
    CASE WHEN kind IN ('object', 'array', 'null') THEN kind ELSE 'scalar' END AS value_kind,
    text AS value_text, value::VARCHAR AS value_json
FROM nodes WHERE depth = 9 AND NOT in_array
QUALIFY row_number() OVER (PARTITION BY academic_year, key ORDER BY doc_seq DESC, id DESC) = 1
