-- uses: catalog_to_curriculum, delivered_offerings, hour_entries, holder_entries, merged_holders
SELECT c.academic_year, c.programme_id, c.semester_no, c.course_id, c.mandatory, c.level_name,
    c.course_name, c.ects, o.erasmus_students,
    (
        SELECT coalesce(sum(contact_hours), 0)::BIGINT FROM hour_entries h
        WHERE h.doc_seq = o.doc_seq AND h.id = o.id AND length(type_acronym) <= 5
    ) AS total_hours,
    (
        SELECT count(DISTINCT staff_id)
        FROM holder_entries h SEMI JOIN merged_holders USING (staff_id)
        WHERE h.doc_seq = o.doc_seq AND h.id = o.id
    ) AS holder_count
FROM catalog_to_curriculum c JOIN delivered_offerings o USING (academic_year, course_id)
