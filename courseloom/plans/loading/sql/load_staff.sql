-- uses: merged_holders
SELECT staff_id,
    if(length(first_name) <= 100, first_name, NULL) AS first_name,
    if(length(last_name) <= 100, last_name, NULL) AS last_name,
    if(length(title) <= 50, title, NULL) AS title,
    if(length(teaching_title) <= 50, teaching_title, NULL) AS teaching_title
FROM merged_holders ANTI JOIN db_staff USING (staff_id)
WHERE staff_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY staff_id ORDER BY academic_year, doc_seq DESC, owner DESC, id DESC
) = 1
