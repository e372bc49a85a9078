WITH kept AS (
    SELECT *, coalesce(event_ts > lag(event_ts) OVER w + INTERVAL 30 SECOND, true) AS starts
    FROM pushed
    WHERE arrived_at <= event_ts + INTERVAL 300 SECOND
    WINDOW w AS (PARTITION BY id ORDER BY event_ts)
)
SELECT id, min(event_ts) AS first_event_timestamp, max(event_ts) AS last_event_timestamp,
    count(*) AS total_events, last(payload ORDER BY event_ts, seq) AS final_payload,
    max(event_ts) + INTERVAL 30 SECOND AS conflation_timestamp
FROM (SELECT *, count_if(starts) OVER (PARTITION BY id ORDER BY event_ts) AS burst FROM kept)
GROUP BY id, burst
