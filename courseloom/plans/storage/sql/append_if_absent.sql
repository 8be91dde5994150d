-- uses: append_rows
SELECT * FROM append_rows
QUALIFY rank() OVER (PARTITION BY programme_id ORDER BY added_in NULLS FIRST) = 1
