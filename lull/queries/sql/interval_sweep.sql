WITH candidates AS (
    SELECT unnest([1, 5, 10, 30, 60, 120, 300, 900, 3600]) AS interval_seconds
), paused AS (
    SELECT id, n, epoch_us(event_ts) AS us, us - lag(us) OVER (PARTITION BY id ORDER BY n) AS pause
    FROM event_time_rows
), sizes AS (
    SELECT interval_seconds, count(*) AS size, max(us) - min(us) AS span
    FROM (
        SELECT *, count(*) FILTER (pause > interval_seconds::BIGINT * 1000000)
            OVER (PARTITION BY interval_seconds, id ORDER BY n) AS burst
        FROM (SELECT *, unnest((SELECT list(interval_seconds) FROM candidates)) AS interval_seconds
            FROM paused)
    )
    GROUP BY interval_seconds, id, burst
)
SELECT interval_seconds, count(size) AS records, count(*) FILTER (size = 1) AS single_event_records,
    max(size) AS largest_record, max(span) AS longest_span_us,
    1 - count(size) / sum(size) AS writes_saved_share
FROM candidates LEFT JOIN sizes USING (interval_seconds)
GROUP BY interval_seconds
