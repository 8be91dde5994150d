-- uses: scan_json_malformed, programmes
SELECT d.academic_year, doc_seq || '.json' AS file_name, coalesce(strlen(doc), 0) AS file_bytes,
    count(reason) = 0 AS is_valid,
    if(count(reason) = 0, count(programme_no)::INT, NULL) AS programmes
FROM catalog_docs d LEFT JOIN scan_json_malformed USING (doc_seq)
LEFT JOIN programmes USING (doc_seq)
GROUP BY ALL
