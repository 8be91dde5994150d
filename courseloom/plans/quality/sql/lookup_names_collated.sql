-- Composed lower case without trailing spaces stands in for the collation.
-- uses: programmes, placements, holder_entries, hour_entries
WITH delivered(name_kind, delivered_name) AS (
    SELECT 'level', level_name FROM programmes
    UNION ALL SELECT 'acronym', acronym FROM programmes
    UNION ALL SELECT 'surname', last_name FROM placements JOIN holder_entries USING (doc_seq, id)
    UNION ALL
    SELECT 'teaching_type', type_acronym FROM placements JOIN hour_entries USING (doc_seq, id)
), known(kind, name, id) AS (
    SELECT 'level', level_name, level_id FROM db_level
    UNION ALL SELECT 'acronym', acronym, programme_id FROM db_programme
    UNION ALL SELECT 'surname', last_name, staff_id FROM db_staff
    UNION ALL SELECT DISTINCT 'teaching_type', type_acronym, NULL FROM db_course_hours
)
SELECT name_kind, delivered_name, mentions,
    count(*) FILTER (name = delivered_name) AS exact_matches, count(name) AS collated_matches,
    min(name) AS stored_name, min(id) AS stored_id
FROM (SELECT *, count(*) AS mentions FROM delivered WHERE delivered_name IS NOT NULL GROUP BY ALL)
LEFT JOIN known ON kind = name_kind
    AND lower(nfc_normalize(rtrim(name, ' '))) = lower(nfc_normalize(rtrim(delivered_name, ' ')))
GROUP BY ALL
