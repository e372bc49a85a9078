SELECT id, min(event_ts) AS first_event_timestamp, max(event_ts) AS last_event_timestamp,
    count(*) AS total_events, last(payload ORDER BY n) AS final_payload,
    least(max(event_ts) + INTERVAL 30 SECOND, moment) AS conflation_timestamp,
    if(max(event_ts) + INTERVAL 30 SECOND > moment, 'drain', 'idle') AS emit_reason
FROM (SELECT *, TIMESTAMP '2025-03-07 12:00:00' AS moment FROM event_time_rows)
WHERE event_ts <= moment
GROUP BY id, burst, moment
