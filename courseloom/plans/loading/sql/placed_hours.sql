-- What a load into empty tables places, with each offering's hours.
-- uses: catalog_to_curriculum, delivered_offerings, hour_entries
SELECT c.academic_year, c.programme_id, c.semester_no, c.course_id, h.type_acronym, c.mandatory,
    c.level_name, h.contact_hours
FROM catalog_to_curriculum c
JOIN delivered_offerings o USING (academic_year, course_id)
LEFT JOIN hour_entries h ON h.doc_seq = o.doc_seq AND h.id = o.id AND length(h.type_acronym) <= 5
