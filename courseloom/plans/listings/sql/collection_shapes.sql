-- uses: placements, nodes
SELECT field_name, coalesce(kind, 'missing') AS value_kind, count(*) AS placements,
    sum(if(kind = 'object', len(json_keys(value)), 0))::BIGINT AS entries
FROM (SELECT doc_seq, id, unnest(['satnica', 'nositelji']) AS field_name FROM placements) p
LEFT JOIN nodes n ON n.doc_seq = p.doc_seq AND n.parent = p.id AND n.key = field_name
GROUP BY ALL
