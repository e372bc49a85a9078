SELECT arrival_day, events, list_avg(waits) AS mean_wait_us,
    waits[(events * 50 + 99) // 100] AS p50_wait_us, waits[(events * 95 + 99) // 100] AS p95_wait_us,
    waits[(events * 99 + 99) // 100] AS p99_wait_us, waits[events] AS max_wait_us
FROM (
    SELECT arrived_at::DATE AS arrival_day, count(*) AS events,
        list_sort(list(epoch_us(conflation_timestamp) - epoch_us(arrived_at))) AS waits
    FROM arrival_rows JOIN arrival_bursts USING (id, burst)
    GROUP BY arrival_day
)
