-- uses: delivered_placements, delivered_offerings
SELECT p.*, erasmus_students
FROM delivered_placements p JOIN delivered_offerings USING (academic_year, course_id)
