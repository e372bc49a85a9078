WITH ordered AS (
    SELECT user_id::VARCHAR AS id, ts, props, row_number() OVER w AS n,
        coalesce(ts > lag(ts) OVER w + INTERVAL 6 HOUR, true) AS starts
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id, props NULLS FIRST)
)
SELECT id, min(ts) AS first_event_timestamp, max(ts) AS last_event_timestamp,
    count(*) AS total_events, last(props ORDER BY n) AS final_payload,
    max(ts) + INTERVAL 6 HOUR AS conflation_timestamp
FROM (SELECT *, count_if(starts) OVER (PARTITION BY id ORDER BY n) AS burst FROM ordered)
GROUP BY id, burst
