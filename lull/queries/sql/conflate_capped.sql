WITH placed AS (
    SELECT *, n - min(n) OVER w AS before, lead(event_ts) OVER w AS next_ts
    FROM event_time_rows
    WINDOW w AS (PARTITION BY id, burst ORDER BY n)
)
SELECT max_events, id, row_number() OVER (PARTITION BY max_events, id ORDER BY min(n)) AS record_no,
    min(event_ts) AS first_event_timestamp, max(event_ts) AS last_event_timestamp,
    count(*) AS total_events, last(payload ORDER BY n) AS final_payload,
    coalesce(last(next_ts ORDER BY n), max(event_ts) + INTERVAL 30 SECOND) AS conflation_timestamp,
    if(last(next_ts ORDER BY n) IS NULL, 'idle', 'cap') AS emit_reason
FROM (SELECT *, unnest([10000, 100]) AS max_events FROM placed)
GROUP BY max_events, id, burst, before // max_events
