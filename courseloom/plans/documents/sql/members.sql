-- Every entry of every object, with the key that the object stands under and the object's owner.
-- uses: nodes
SELECT e.*, o.key AS under_key, o.parent AS owner, o.in_courses AS owner_in_courses
FROM nodes o JOIN nodes e ON e.doc_seq = o.doc_seq AND e.parent = o.id
WHERE o.kind = 'object'
