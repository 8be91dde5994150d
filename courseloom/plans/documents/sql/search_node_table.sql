-- uses: json_merge_children
SELECT * FROM json_merge_children
