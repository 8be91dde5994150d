-- uses: placements, nodes
SELECT text AS value_text, count(*) AS occurrences, TRY_CAST(numeral AS DOUBLE) AS ects
FROM placements p LEFT JOIN nodes n ON n.doc_seq = p.doc_seq AND n.parent = p.id AND n.key = 'ECTS'
GROUP BY text, numeral
