SELECT min(entry_no) AS first_entry_no, max(entry_no) AS last_entry_no, id, first_event_timestamp,
    last_event_timestamp, event_count, count(*) AS copies,
    count(DISTINCT conflation_timestamp) AS runs, event_count * (count(*) - 1) AS overcounted_events
FROM decoded_entries
WHERE sound
GROUP BY id, first_event_timestamp, last_event_timestamp, event_count, final_payload
HAVING count(*) > 1
