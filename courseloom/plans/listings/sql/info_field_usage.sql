-- uses: programmes, nodes
SELECT if(n.id IS NULL, '(not sent)', n.text) AS value_text, count(*) AS occurrences
FROM programmes p
LEFT JOIN nodes n ON n.doc_seq = p.doc_seq AND n.parent = p.info_id AND n.key = 'modul'
GROUP BY ALL
