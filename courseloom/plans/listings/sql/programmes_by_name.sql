-- uses: programmes
SELECT academic_year, doc_seq, programme_no, programme_name,
    row_number() OVER (
        PARTITION BY academic_year ORDER BY programme_name NULLS FIRST, doc_seq, id
    ) AS row_no
FROM programmes
