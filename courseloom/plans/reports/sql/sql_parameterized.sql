-- uses: holdings
SELECT call_no, staff_id, course_year_id, course_id
FROM (VALUES (1, 2023, 'Vrelundić'), (2, 2022, 'Vrelundić'), (3, 2023, 'x'' OR ''1''=''1'))
    calls(call_no, academic_year, last_name)
JOIN holdings USING (academic_year, last_name)
