SELECT course_id, course_name,
    dense_rank() OVER (ORDER BY icu_sort_key(lower(course_name), 'hr') NULLS FIRST) AS name_rank
FROM db_course
