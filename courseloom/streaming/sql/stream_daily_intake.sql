-- uses: scan_json_malformed, placements
SELECT exported_at::DATE AS export_day, faculty_code, count(DISTINCT doc_seq) AS documents,
    count(reason) AS rejected, count(placement_no) AS placements
FROM catalog_docs LEFT JOIN scan_json_malformed USING (doc_seq) LEFT JOIN placements USING (doc_seq)
WHERE exported_at IS NOT NULL
GROUP BY ALL
