SELECT date_trunc('hour', instant) AS hour_start,
    count(*) FILTER (kind = 'event') AS events_processed,
    count(*) FILTER (kind = 'skipped') AS skipped_events,
    count(*) FILTER (kind = 'record') AS conflated_records,
    count(*) FILTER (abs(jump) > 300000000) AS clock_skew_events,
    count(*) FILTER (jump < 0) AS out_of_order_events
FROM (
    SELECT 'event' AS kind, arrived_at AS instant, if(starts, 0, jump_us) AS jump FROM arrival_rows
    UNION ALL
    SELECT 'record', conflation_timestamp, 0 FROM arrival_bursts
    UNION ALL
    SELECT 'skipped', timezone('UTC', arrived_at), 0
    FROM object_events
    WHERE id IS NULL OR event_ts IS NULL
)
GROUP BY hour_start
