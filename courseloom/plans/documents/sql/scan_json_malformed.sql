-- uses: parsed_values
SELECT d.doc_seq, d.academic_year,
    CASE WHEN doc IS NULL OR regexp_full_match(doc, '[ \t\r\n]*') THEN 'empty'
        WHEN root.type IS NULL THEN 'malformed' ELSE 'not_object' END AS reason,
    strlen(doc) AS doc_bytes
FROM catalog_docs d LEFT JOIN parsed_values root ON root.doc_seq = d.doc_seq AND root.parent IS NULL
WHERE root.type IS DISTINCT FROM 'OBJECT'
