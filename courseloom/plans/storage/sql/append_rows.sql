-- uses: programmes
SELECT programme_id, programme_name, acronym, module_name, NULL::INT AS added_in FROM db_programme
UNION ALL
SELECT programme_id, programme_name, acronym, module_name, academic_year FROM programmes
