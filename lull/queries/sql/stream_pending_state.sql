SELECT id, min_by(event_ts, n) AS first_event_timestamp, max_by(event_ts, n) AS last_event_timestamp,
    count(*) AS total_events, last(payload ORDER BY n) AS final_payload,
    max(arrived_at) + INTERVAL 30 SECOND AS timer_due
FROM arrival_rows
WHERE arrived_at <= TIMESTAMP '2025-03-07 12:00:00'
GROUP BY id, burst
HAVING timer_due > TIMESTAMP '2025-03-07 12:00:00'
