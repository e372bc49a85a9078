SELECT id, row_number() OVER (PARTITION BY id ORDER BY min(n)) AS record_no,
    min_by(event_ts, n) AS first_event_timestamp, max_by(event_ts, n) AS last_event_timestamp,
    count(*) AS total_events, last(payload ORDER BY n) AS final_payload,
    least(last(next_arrival ORDER BY n), max(arrived_at) + INTERVAL 30 SECOND) AS conflation_timestamp,
    if(last(next_arrival ORDER BY n) <= max(arrived_at) + INTERVAL 30 SECOND, 'cap', 'idle')
        AS emit_reason,
    count(*) FILTER (before % 10000 > 0 AND abs(jump_us) > 300000000) AS clock_skew_events,
    count(*) FILTER (before % 10000 > 0 AND jump_us < 0) AS out_of_order_events,
    min(arrived_at) AS opened_at, max(arrived_at) AS last_at
FROM arrival_rows
GROUP BY id, burst, before // 10000
