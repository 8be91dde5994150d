-- uses: indexed_courses, holder_entries
SELECT academic_year, course_key, course_id,
    to_json(coalesce(
        list(struct_pack(staff_id, first_name, last_name) ORDER BY holder_no)
            FILTER (holder_no > 0),
        []
    ))::VARCHAR AS holders_json
FROM indexed_courses LEFT JOIN holder_entries USING (doc_seq, id)
GROUP BY ALL
