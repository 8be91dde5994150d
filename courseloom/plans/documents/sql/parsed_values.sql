-- Every value of every well-formed text without a repeated key. Ids ascend in text order.
WITH tree AS (
    SELECT doc_seq, academic_year, t.id, t.parent, t.key, t.type, t.value
    FROM (SELECT * FROM catalog_docs WHERE json_valid(doc)) d, json_tree(d.doc) t
)
SELECT * FROM tree
WHERE doc_seq NOT IN (SELECT doc_seq FROM tree GROUP BY doc_seq, parent, key HAVING count(*) > 1)
