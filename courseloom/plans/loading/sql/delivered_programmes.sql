-- uses: programmes
SELECT programme_id,
    if(length(programme_name) <= 100, programme_name, NULL) AS programme_name,
    if(length(acronym) <= 20, acronym, NULL) AS acronym,
    if(length(module_name) <= 100, module_name, NULL) AS module_name,
    if(length(level_name) <= 100, level_name, NULL) AS level_name
FROM programmes WHERE programme_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY programme_id ORDER BY academic_year, doc_seq, id) = 1
