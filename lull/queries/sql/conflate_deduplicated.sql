SELECT id, min(event_ts) AS first_event_timestamp, max(event_ts) AS last_event_timestamp,
    count(*) AS total_events, last(payload ORDER BY event_ts, seq) AS final_payload,
    max(event_ts) + INTERVAL 30 SECOND AS conflation_timestamp,
    sum(copies - 1)::BIGINT AS duplicates_removed
FROM (
    SELECT id, burst, event_ts, payload, min(seq) AS seq, count(*) AS copies
    FROM event_time_rows
    GROUP BY ALL
)
GROUP BY id, burst
