-- uses: doc_programme_curriculum
SELECT * FROM doc_programme_curriculum
