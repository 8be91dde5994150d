-- uses: placements, hour_entries
SELECT hours_text AS value_text, count(*) AS occurrences, contact_hours
FROM placements JOIN hour_entries USING (doc_seq, id)
GROUP BY ALL
