SELECT DISTINCT query_name,
    CASE WHEN ends_with(query_name, ' (JSON)') THEN query_name[:-8]
        WHEN NOT regexp_matches(lower(replace(query_name, ' ', '')), '(\(json|json\))$')
        THEN query_name || ' (JSON)' END AS twin_name
FROM query_timings WHERE query_name IS NOT NULL
