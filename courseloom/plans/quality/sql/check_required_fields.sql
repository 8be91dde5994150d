-- uses: checked_nodes, nodes, programmes
WITH required AS (
    SELECT 'info' AS role, unnest(['ISVU', 'akronim', 'razina', 'studij', 'modul']) AS key
    UNION ALL SELECT 'semester', 'semester'
    UNION ALL SELECT 'holder', unnest(['userID', 'firstName', 'lastName', 'title', 'teachingTitle'])
), missing AS (
    SELECT c.doc_seq, if(role = 'info', 'Info.', '') || r.key AS field_name
    FROM checked_nodes c JOIN required r USING (role)
    ANTI JOIN nodes n ON n.doc_seq = c.doc_seq AND n.parent = c.id AND n.key = r.key
    UNION ALL
    SELECT doc_seq, 'Info' FROM programmes WHERE info_id IS NULL
)
SELECT *, count(*) AS missing_count FROM missing GROUP BY ALL
