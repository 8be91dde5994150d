-- uses: unnest_holders
SELECT academic_year, staff_id,
    last(first_name ORDER BY doc_seq, placement_no, holder_no) AS first_name,
    last(last_name ORDER BY doc_seq, placement_no, holder_no) AS last_name,
    count(*) AS mentions
FROM unnest_holders WHERE staff_id IS NOT NULL
GROUP BY ALL
