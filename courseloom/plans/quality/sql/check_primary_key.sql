-- uses: delivered_keys
SELECT table_name, academic_year, programme_id, semester_no, course_id,
    if(bool_or(incomplete), 'null_key', 'repeated_key') AS problem, count(*) AS row_count
FROM delivered_keys
GROUP BY ALL HAVING bool_or(incomplete) OR count(*) > 1
