WITH arrivals AS (
    SELECT date_trunc('minute', clock_second) AS minute_start, sum(n)::BIGINT AS n, max(n) AS peak
    FROM (SELECT date_trunc('second', arrived_at) AS clock_second, count(*) AS n FROM pushed GROUP BY 1)
    GROUP BY minute_start
), emissions AS (
    SELECT date_trunc('minute', conflation_timestamp) AS minute_start, count(*) AS records,
        sum(total_events)::BIGINT AS emitted
    FROM arrival_bursts
    GROUP BY minute_start
)
SELECT minute_start, coalesce(n, 0) AS events_in, coalesce(peak, 0) AS peak_events_per_second,
    coalesce(records, 0) AS records_out, coalesce(emitted, 0) AS events_out,
    emitted / records AS events_per_record,
    sum(events_in - events_out) OVER (ORDER BY minute_start)::BIGINT AS events_waiting
FROM arrivals FULL JOIN emissions USING (minute_start)
