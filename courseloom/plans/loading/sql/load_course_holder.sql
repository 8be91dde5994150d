-- uses: delivered_offerings, holder_entries, load_staff
SELECT academic_year, course_id, staff_id
FROM delivered_offerings JOIN holder_entries USING (doc_seq, id)
WHERE staff_id IN (SELECT staff_id FROM db_staff UNION SELECT staff_id FROM load_staff)
EXCEPT
SELECT academic_year, course_id, staff_id
FROM db_course_holder JOIN db_course_year USING (course_year_id)
