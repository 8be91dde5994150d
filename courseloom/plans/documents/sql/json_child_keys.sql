-- uses: members
SELECT under_key AS search_key, key AS child_key, count(*) AS occurrences
FROM members WHERE under_key IN ('satnica', 'predmeti') AND NOT in_array
GROUP BY ALL
