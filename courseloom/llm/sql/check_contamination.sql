-- Every window of the benchmark is joined to every run of document words of its size.
WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
), runs AS (
    SELECT doc_id, item_id, len(words) AS n_words, size,
        unnest([
            {'start': start, 'run': array_to_string(words[start:start + size - 1], ' ')}
            FOR start IN generate_series(1, len(words) - size + 1)
        ], recursive := true)
    FROM worded JOIN (
        SELECT DISTINCT least(len(words), 13) AS size FROM worded WHERE doc_id IS NULL
    ) ON size > 0
), hits AS (
    SELECT d.doc_id, b.item_id::TEXT AS item, unnest(range(d.start, d.start + d.size)) AS word
    FROM runs d JOIN runs b USING (run)
    WHERE d.doc_id IS NOT NULL AND b.doc_id IS NULL AND b.size = least(b.n_words, 13)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
