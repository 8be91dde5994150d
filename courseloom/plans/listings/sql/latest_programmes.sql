-- uses: programmes
SELECT academic_year, programme_id, doc_seq, programme_no, programme_name, acronym, module_name,
    level_name, min(doc_seq) OVER (PARTITION BY academic_year, programme_id) AS first_doc_seq
FROM programmes WHERE programme_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY academic_year, programme_id ORDER BY doc_seq DESC, id DESC
) = 1
