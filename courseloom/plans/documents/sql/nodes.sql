-- Every value of the valid documents, with where it stands and what it reads as.
-- uses: parsed_values
WITH RECURSIVE walk AS (
    SELECT *, 0 AS depth, false AS is_item, false AS in_array, false AS in_courses
    FROM parsed_values WHERE parent IS NULL AND type = 'OBJECT'
    UNION ALL
    SELECT v.*, w.depth + 1, w.type = 'ARRAY', w.in_array OR w.type = 'ARRAY',
        w.in_courses OR w.key IS NOT DISTINCT FROM 'predmeti'
    FROM walk w JOIN parsed_values v ON v.doc_seq = w.doc_seq AND v.parent = w.id
)
SELECT *,
    CASE type WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
        ELSE lower(type) END AS kind,
    CASE WHEN type NOT IN ('OBJECT', 'ARRAY') THEN value ->> '$' END AS text,
    CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        THEN trim(text) END AS numeral,
    CASE WHEN regexp_full_match(numeral, '[0-9]+') THEN TRY_CAST(numeral AS BIGINT)
        ELSE TRY_CAST(trunc(TRY_CAST(numeral AS DECIMAL(38, 19))) AS BIGINT) END AS as_id,
    TRY_CAST(as_id AS INT) AS as_count,
    TRY_CAST(numeral AS DECIMAL(3, 1)) AS as_credits
FROM walk
