-- Every run of up to three lines is compared by its text, with no hashes or fingerprints.
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) - 1 AS number, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), ahead AS (
    SELECT doc_id, list(number) OVER next AS numbers, list(content) OVER next AS contents
    FROM (SELECT *, trim(line, concat(' ', chr(9), chr(11), chr(12), chr(13))) content FROM lines)
    WHERE content != ''
    WINDOW next AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), repeats AS (
    SELECT doc_id, generate_series(numbers[1], numbers[size]) AS run
    FROM ahead JOIN range(1, 4) sizes(size) ON size <= len(numbers)
    WHERE size = 3 OR length(array_to_string(contents[:size], '')) >= 200
    QUALIFY row_number() OVER (PARTITION BY contents[:size] ORDER BY doc_id, numbers) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(run) AS number, true AS gone FROM repeats
)
SELECT doc_id, count(*) AS n_lines, count(gone) AS n_removed,
    coalesce(string_agg(number, ',' ORDER BY number) FILTER (gone), '') AS removed_lines,
    coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS text
FROM lines LEFT JOIN removed USING (doc_id, number)
GROUP BY doc_id
