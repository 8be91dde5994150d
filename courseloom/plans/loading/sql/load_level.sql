-- uses: nodes
SELECT level_name, row_number() OVER (ORDER BY level_name NULLS FIRST) + (
    SELECT coalesce(max(level_id), 0) FROM (FROM db_level UNION ALL BY NAME FROM db_programme)
) AS level_id
FROM (
    SELECT text AS level_name FROM nodes
    WHERE key = 'razina' AND NOT in_array AND kind NOT IN ('object', 'array')
        AND coalesce(length(text), 0) <= 100
    EXCEPT SELECT level_name FROM db_level
)
