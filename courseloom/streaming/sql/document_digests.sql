SELECT academic_year, sha256(doc) AS doc_sha256, strlen(doc) AS doc_bytes, doc_seq
FROM catalog_docs WHERE doc IS NOT NULL
