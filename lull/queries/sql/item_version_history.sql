SELECT entry_no, id, row_number() OVER w AS version_no, conflation_timestamp AS valid_from,
    lead(conflation_timestamp) OVER w AS valid_to, last_event_timestamp, event_count, final_payload,
    last_event_timestamp < max(last_event_timestamp) OVER w AS went_back
FROM decoded_entries
WHERE sound
WINDOW w AS (PARTITION BY id ORDER BY conflation_timestamp, entry_no)
