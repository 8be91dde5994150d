-- uses: delivered_courses
SELECT * FROM delivered_courses ANTI JOIN db_course USING (course_id)
