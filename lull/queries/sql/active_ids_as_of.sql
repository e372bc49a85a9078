SELECT id, min(event_ts) AS first_event_timestamp, max(event_ts) AS last_event_timestamp,
    count(*) AS pending_events, max(event_ts) + INTERVAL 30 SECOND AS timer_due
FROM event_time_rows
WHERE event_ts <= TIMESTAMP '2025-03-07 12:00:00'
GROUP BY id, burst
HAVING timer_due > TIMESTAMP '2025-03-07 12:00:00'
