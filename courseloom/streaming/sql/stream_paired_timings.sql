-- uses: measurements
SELECT a.timing_id AS sql_timing_id, b.timing_id AS json_timing_id, a.run_id, a.query_name,
    (b.elapsed_s - a.elapsed_s) / nullif(a.elapsed_s, 0) * 100 AS pct_diff,
    if(b.elapsed_s < a.elapsed_s, 'JSON', 'SQL') AS faster
FROM measurements a
JOIN measurements b ON b.run_id = a.run_id AND b.query_name = a.query_name || ' (JSON)'
WHERE NOT ends_with(a.query_name, '(JSON)')
    AND b.measured_at BETWEEN a.measured_at AND a.measured_at + INTERVAL 60 SECONDS
