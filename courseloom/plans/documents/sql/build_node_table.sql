-- uses: nodes
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY doc_seq ORDER BY id) - 1 AS node_no FROM nodes
), paths AS (
    SELECT doc_seq, id, node_no, 0::BIGINT AS parent_no, '' AS node_path
    FROM numbered WHERE depth = 0
    UNION ALL
    SELECT n.doc_seq, n.id, n.node_no, p.node_no,
        p.node_path || '/' || replace(replace(n.key, '~', '~0'), '/', '~1')
    FROM paths p JOIN numbered n ON n.doc_seq = p.doc_seq AND n.parent = p.id
)
SELECT doc_seq, node_no, academic_year, parent_no, node_path, if(is_item, NULL, key) AS node_key,
    kind AS value_kind, text AS value_text, in_array
FROM paths JOIN nodes USING (doc_seq, id)
WHERE depth > 0
