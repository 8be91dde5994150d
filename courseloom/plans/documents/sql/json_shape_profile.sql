-- uses: nodes
SELECT depth AS node_depth,
    CASE WHEN is_item THEN '[]' WHEN regexp_full_match(key, '[0-9]+') THEN '#' ELSE key END
        AS key_label,
    kind AS value_kind, count(*) AS nodes, count(DISTINCT doc_seq) AS documents
FROM nodes WHERE depth > 0
GROUP BY ALL
