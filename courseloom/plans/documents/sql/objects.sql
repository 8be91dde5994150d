-- Every object, with those of its fields that the catalogue knows.
-- uses: nodes
SELECT o.doc_seq, o.academic_year, o.id, o.parent, o.key, o.depth, o.in_array, o.in_courses,
    max(f.as_id) FILTER (f.key = 'ISVU') AS isvu,
    max(f.text) FILTER (f.key = 'studij') AS programme_name,
    max(f.text) FILTER (f.key = 'akronim') AS acronym,
    max(f.text) FILTER (f.key = 'modul') AS module_name,
    max(f.text) FILTER (f.key = 'razina') AS level_name,
    max(f.as_count) FILTER (f.key = 'semester') AS semester_no,
    max(f.text) FILTER (f.key = 'groupID') AS group_id,
    max(f.text) FILTER (f.key = 'subjectID') AS subject_id,
    max(f.text) FILTER (f.key = 'PMkod') AS course_code,
    max(f.text) FILTER (f.key = 'naziv') AS course_name,
    max(f.as_credits) FILTER (f.key = 'ECTS') AS ects,
    max(TRY_CAST(f.numeral AS DOUBLE)) FILTER (f.key = 'ECTS') AS unrounded_ects,
    max(f.as_count) FILTER (f.key = 'erasmus') AS erasmus_students,
    max(f.as_id) FILTER (f.key = 'userID') AS staff_id,
    max(f.text) FILTER (f.key = 'firstName') AS first_name,
    max(f.text) FILTER (f.key = 'lastName') AS last_name,
    max(f.text) FILTER (f.key = 'title') AS title,
    max(f.text) FILTER (f.key = 'teachingTitle') AS teaching_title
FROM nodes o LEFT JOIN nodes f ON f.doc_seq = o.doc_seq AND f.parent = o.id
WHERE o.kind = 'object'
GROUP BY ALL
