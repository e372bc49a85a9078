SELECT * EXCLUDE (clock_skew_events, out_of_order_events, opened_at, last_at),
    opened_at <= TIMESTAMP '2025-03-07 12:00:00' AND last_at > TIMESTAMP '2025-03-07 12:00:00'
        AS spans_restart
FROM arrival_groups
