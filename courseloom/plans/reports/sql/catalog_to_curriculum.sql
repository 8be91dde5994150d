-- uses: delivered_placements, delivered_courses, delivered_programmes
SELECT academic_year, programme_id, semester_no, course_id, course_name, ects, mandatory,
    programme_name, module_name, level_name
FROM delivered_placements
JOIN delivered_courses USING (course_id)
JOIN delivered_programmes USING (programme_id)
