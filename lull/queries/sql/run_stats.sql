SELECT as_of,
    (SELECT count(*) FROM pushed WHERE arrived_at < as_of) AS total_events_processed,
    (SELECT count(DISTINCT id) FROM pushed WHERE arrived_at < as_of) AS unique_ids,
    (SELECT count(*) FROM arrival_groups WHERE conflation_timestamp < as_of)
        AS total_conflated_records,
    (SELECT count(*) FROM arrival_groups WHERE opened_at < as_of AND conflation_timestamp >= as_of)
        AS active_timers,
    (SELECT count(*) FROM arrival_rows
        WHERE arrived_at < as_of AND before % 10000 > 0 AND abs(jump_us) > 300000000)
        AS clock_skew_events,
    0::BIGINT AS events_dropped
FROM (SELECT DISTINCT arrived_at::DATE + INTERVAL 1 DAY AS as_of FROM pushed)
