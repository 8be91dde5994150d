SELECT DISTINCT * FROM query_timings WHERE query_name IS NOT NULL AND isfinite(elapsed_s)
