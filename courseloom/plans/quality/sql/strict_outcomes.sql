-- uses: validate_catalog, check_required_fields
SELECT doc_seq, academic_year,
    CASE WHEN NOT is_valid THEN 'invalid'
        WHEN doc_seq IN (SELECT doc_seq FROM check_required_fields) THEN 'missing_key'
        WHEN null_keys > 0 THEN 'null_key'
        WHEN repeated_keys > 0 THEN 'repeated_key'
        WHEN misfit_values > 0 THEN 'misfit_value'
        ELSE 'loaded' END AS outcome
FROM validate_catalog JOIN catalog_docs USING (doc_seq)
