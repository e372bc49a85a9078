SELECT id, min_by(event_ts, n) AS first_event_timestamp, max_by(event_ts, n) AS last_event_timestamp,
    count(*) AS total_events, last(payload ORDER BY n) AS final_payload,
    max(arrived_at) + INTERVAL 30 SECOND AS conflation_timestamp,
    min(arrived_at) AS opened_at, burst
FROM arrival_rows
GROUP BY id, burst
