-- uses: measurements
SELECT timing_id, printf('%s: %.6f s', query_name, elapsed_s) AS line FROM measurements
