SELECT id, min(event_ts) AS first_event_timestamp, max(event_ts) AS last_event_timestamp,
    count(*) AS total_events, last(payload ORDER BY n) AS final_payload,
    max(event_ts) + INTERVAL 30 SECOND AS conflation_timestamp,
    burst, max_by(seq, n) AS final_seq, max(arrived_at) AS settled_at
FROM event_time_rows
GROUP BY id, burst
