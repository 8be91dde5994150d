-- Each course's first placement of each year, with texts that are too wide blanked.
-- uses: placements
SELECT * REPLACE (
    if(length(course_code) <= 10, course_code, NULL) AS course_code,
    if(length(course_name) <= 100, course_name, NULL) AS course_name,
    coalesce(erasmus_students, 0) AS erasmus_students
)
FROM placements WHERE course_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY academic_year, course_id ORDER BY doc_seq, placement_no) = 1
