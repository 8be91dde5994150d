-- uses: unnest_holders
SELECT academic_year, doc_seq, placement_no, holder_no, staff_id
FROM unnest_holders SEMI JOIN db_staff USING (staff_id)
