-- uses: programme_offerings
SELECT programme_id, academic_year,
    (row_number() OVER (
        PARTITION BY programme_id, academic_year ORDER BY erasmus_students DESC, course_year_id
    ))::INT AS rank_no,
    course_year_id, course_name, erasmus_students
FROM programme_offerings WHERE erasmus_students > 0
QUALIFY rank_no <= 3
