-- uses: nodes
SELECT key AS search_key, text AS value_text, count(*) AS occurrences
FROM nodes
WHERE key IN ('razina', 'lastName') AND NOT in_array AND kind NOT IN ('object', 'array')
GROUP BY ALL
