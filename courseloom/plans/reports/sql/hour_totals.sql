-- uses: hour_entries
SELECT doc_seq, id, sum(contact_hours)::BIGINT AS hours,
    count(contact_hours) < count(*) AS unreadable
FROM hour_entries GROUP BY ALL
