-- uses: delivered_programmes, load_level
SELECT p.*, min(l.level_id) AS level_id
FROM (FROM delivered_programmes ANTI JOIN db_programme USING (programme_id)) p
LEFT JOIN (FROM db_level UNION ALL BY NAME FROM load_level) l USING (level_name)
GROUP BY ALL
