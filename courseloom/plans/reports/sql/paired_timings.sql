-- uses: measurements
WITH latest AS (
    SELECT run_id, query_name, arg_max(elapsed_s, timing_id) AS seconds
    FROM measurements GROUP BY ALL
)
SELECT a.run_id, a.query_name, a.seconds AS sql_s, b.seconds AS json_s,
    (json_s - sql_s) / nullif(sql_s, 0) * 100 AS pct_diff,
    if(json_s < sql_s, 'JSON', 'SQL') AS faster
FROM latest a JOIN latest b ON b.run_id = a.run_id AND b.query_name = a.query_name || ' (JSON)'
WHERE NOT ends_with(a.query_name, '(JSON)')
