-- uses: programmes
SELECT * EXCLUDE (id, info_id) FROM programmes
