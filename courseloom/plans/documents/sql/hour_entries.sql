-- The hours of any object, which is named by doc_seq and id.
-- uses: members
SELECT doc_seq, owner AS id, key AS type_acronym, text AS hours_text, as_count AS contact_hours
FROM members WHERE under_key = 'satnica'
