WITH known AS (
    SELECT *, coalesce(event_ts > lag(event_ts) OVER w + INTERVAL 30 SECOND, true) AS starts
    FROM pushed
    WHERE arrived_at <= TIMESTAMP '2025-03-07 12:00:00'
    WINDOW w AS (PARTITION BY id ORDER BY event_ts)
), published AS (
    SELECT id, min(event_ts) AS first_event_timestamp, count(*) AS old_total_events
    FROM (SELECT *, count_if(starts) OVER (PARTITION BY id ORDER BY event_ts) AS burst FROM known)
    GROUP BY id, burst
    HAVING max(event_ts) + INTERVAL 30 SECOND <= TIMESTAMP '2025-03-07 12:00:00'
), corrected AS (
    SELECT * FROM event_time_bursts WHERE conflation_timestamp <= TIMESTAMP '2025-03-07 12:00:00'
)
SELECT id, first_event_timestamp,
    CASE WHEN old_total_events IS NULL THEN 'insert' WHEN total_events IS NULL THEN 'delete'
        ELSE 'update' END AS change_type,
    old_total_events, total_events AS new_total_events, last_event_timestamp, final_payload
FROM published FULL JOIN corrected USING (id, first_event_timestamp)
WHERE old_total_events IS DISTINCT FROM total_events
