-- uses: members
SELECT key AS type_acronym FROM members
WHERE under_key = 'satnica' AND NOT in_array AND length(key) <= 5
EXCEPT SELECT type_acronym FROM db_course_hours
