SELECT programme_id, semester_no, min(semester_id) AS semester_id, count(*) AS copies
FROM db_semester WHERE programme_id IS NOT NULL AND semester_no IS NOT NULL
GROUP BY ALL
