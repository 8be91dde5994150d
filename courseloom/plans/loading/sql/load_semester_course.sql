-- uses: delivered_placements, stored_placements
SELECT * FROM delivered_placements
ANTI JOIN stored_placements USING (academic_year, programme_id, semester_no, course_id)
