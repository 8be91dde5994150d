-- uses: members
SELECT key AS child_key, count(*) AS occurrences,
    regexp_full_match(key, '\p{Nd}+') AS is_semester_key
FROM members WHERE depth = 3 AND NOT in_array
GROUP BY key
