-- uses: unnest_holders
SELECT staff_id, academic_year, doc_seq, first_name, last_name, title, teaching_title,
    count(*) OVER (PARTITION BY staff_id) AS mentions
FROM unnest_holders WHERE staff_id IS NOT NULL
QUALIFY mentions = row_number() OVER (
    PARTITION BY staff_id ORDER BY academic_year, doc_seq, placement_no, holder_no
)
