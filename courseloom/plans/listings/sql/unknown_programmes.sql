-- uses: unnest_programmes
SELECT * FROM unnest_programmes ANTI JOIN db_programme USING (programme_id)
