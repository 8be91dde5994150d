-- uses: merged_holders
SELECT academic_year, key AS child_key, doc_seq, staff_id, first_name, teaching_title,
    value::VARCHAR AS value_json
FROM merged_holders
