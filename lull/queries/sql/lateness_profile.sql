WITH allowances AS (
    SELECT unnest([1, 5, 30, 300, 3600, 86400]) AS allowed_seconds
), harm AS (
    SELECT allowed_seconds, id, total_events, count(*) AS late, bool_or(seq = final_seq) AS final_late
    FROM event_time_rows
    JOIN event_time_bursts USING (id, burst)
    JOIN allowances ON arrived_at > event_ts + to_seconds(allowed_seconds)
    GROUP BY allowed_seconds, id, burst, total_events
)
SELECT allowed_seconds, coalesce(sum(late), 0)::BIGINT AS late_events,
    late_events / nullif((SELECT count(*) FROM pushed), 0) AS late_share,
    count(DISTINCT id) AS late_ids, count(late) AS records_touched,
    count(*) FILTER (final_late) AS final_events_lost,
    count(*) FILTER (late = total_events) AS records_lost
FROM allowances LEFT JOIN harm USING (allowed_seconds)
GROUP BY allowed_seconds
