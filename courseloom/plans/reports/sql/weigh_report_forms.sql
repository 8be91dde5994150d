-- uses: paired_timings
WITH ratios AS (
    SELECT query_name, count(*) AS pairs, count(*) FILTER (faster = 'JSON') AS json_wins,
        geomean(json_s / sql_s) AS json_ratio,
        if(pairs >= 30, exp(1.96 * stddev_samp(ln(json_s / sql_s)) / sqrt(pairs)), NULL) AS spread
    FROM paired_timings WHERE sql_s > 0 AND json_s > 0 GROUP BY query_name
)
SELECT query_name, pairs, json_wins, json_ratio,
    json_ratio / spread AS ratio_low, json_ratio * spread AS ratio_high,
    CASE WHEN ratio_low > 1 THEN 'SQL' WHEN ratio_high < 1 THEN 'JSON' ELSE 'undecided' END
        AS faster
FROM ratios
