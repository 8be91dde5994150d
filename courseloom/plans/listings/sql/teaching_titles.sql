-- uses: unnest_holders
SELECT DISTINCT teaching_title FROM unnest_holders
