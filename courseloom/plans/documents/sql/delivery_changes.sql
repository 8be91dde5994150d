-- uses: programmes, nodes
WITH RECURSIVE deliveries AS (
    SELECT programme_id, doc_seq, min(id) AS id,
        lag(doc_seq) OVER (PARTITION BY programme_id ORDER BY academic_year, doc_seq) AS previous
    FROM programmes WHERE programme_id IS NOT NULL GROUP BY programme_id, academic_year, doc_seq
), walk AS (
    SELECT programme_id, doc_seq, id, '' AS value_path FROM deliveries
    UNION ALL
    SELECT programme_id, n.doc_seq, n.id,
        value_path || '/' || replace(replace(n.key, '~', '~0'), '/', '~1')
    FROM walk w JOIN nodes n ON n.doc_seq = w.doc_seq AND n.parent = w.id
), leaves AS (
    SELECT programme_id, doc_seq, value_path,
        CASE kind WHEN 'object' THEN '{}' WHEN 'array' THEN '[]' ELSE text END AS value
    FROM walk JOIN nodes USING (doc_seq, id)
    ANTI JOIN (SELECT doc_seq, parent AS id FROM nodes) USING (doc_seq, id)
), newer AS (
    SELECT l.*, previous, true AS present
    FROM leaves l JOIN deliveries USING (programme_id, doc_seq) WHERE previous IS NOT NULL
), older AS (
    SELECT d.programme_id, d.doc_seq, value_path, value, previous, true AS present
    FROM leaves l JOIN deliveries d ON d.programme_id = l.programme_id AND d.previous = l.doc_seq
)
SELECT programme_id, doc_seq, previous AS previous_doc_seq, value_path,
    CASE WHEN o.present IS NULL THEN 'added' WHEN n.present IS NULL THEN 'removed'
        ELSE 'changed' END AS change_kind,
    o.value AS old_value, n.value AS new_value
FROM newer n FULL JOIN older o USING (programme_id, doc_seq, previous, value_path)
WHERE n.present IS DISTINCT FROM o.present OR n.value IS DISTINCT FROM o.value
