-- uses: stored_placements
SELECT semester_year_id, y.academic_year, s.programme_id, s.semester_no,
    count(*) FILTER (mandatory) AS mandatory_courses,
    count(*) FILTER (NOT mandatory) AS elective_courses,
    coalesce(sum(ects) FILTER (mandatory), 0)::DECIMAL(13, 1) AS mandatory_ects,
    coalesce(sum(ects) FILTER (NOT mandatory), 0)::DECIMAL(13, 1) AS elective_ects
FROM db_semester_year y
LEFT JOIN db_semester s USING (semester_id)
LEFT JOIN stored_placements USING (semester_year_id)
GROUP BY ALL
