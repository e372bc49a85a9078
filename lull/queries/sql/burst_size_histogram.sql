SELECT 1::BIGINT << (length(bin(total_events)) - 1) AS size_from, count(*) AS records,
    sum(total_events)::BIGINT AS events, count(DISTINCT id) AS unique_ids,
    avg(epoch_us(last_event_timestamp) - epoch_us(first_event_timestamp)) / 1e6 AS mean_span_seconds,
    sum(sum(total_events)) OVER (ORDER BY min(total_events)) / (SELECT count(*) FROM pushed)
        AS cumulative_event_share
FROM event_time_bursts
GROUP BY size_from
