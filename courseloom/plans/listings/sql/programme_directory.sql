SELECT level_name, programme_name, module_name, programme_id,
    row_number() OVER (
        ORDER BY level_name NULLS FIRST, programme_name NULLS FIRST, module_name NULLS FIRST,
            programme_id DESC
    ) AS row_no
FROM db_programme LEFT JOIN db_level USING (level_id)
