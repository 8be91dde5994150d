-- uses: unnest_programmes
SELECT * EXCLUDE (programme_no) FROM unnest_programmes WHERE acronym = 'PD-I'
