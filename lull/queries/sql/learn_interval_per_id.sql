WITH gaps AS (
    SELECT id, arrived_at >= TIMESTAMP '2025-03-08 00:00:00' AS is_test, epoch_us(arrived_at) AS us,
        us - lag(us) OVER (PARTITION BY id, is_test ORDER BY us) AS gap
    FROM pushed
), learned AS (
    SELECT id, list((gap + 999999) // 1000000 ORDER BY gap)
            FILTER (NOT is_test AND gap BETWEEN 1 AND 300000000) AS pauses,
        coalesce(len(pauses), 0) AS training_gaps,
        if(training_gaps >= 10, pauses[(training_gaps * 95 + 99) // 100], 30) AS chosen
    FROM gaps
    GROUP BY id
)
SELECT id, training_gaps, chosen::INTEGER AS interval_seconds,
    count(*) FILTER (is_test) AS test_events,
    count(*) FILTER (is_test AND (gap IS NULL OR gap > 30000000)) AS records_default,
    count(*) FILTER (is_test AND (gap IS NULL OR gap > chosen * 1000000)) AS records_learned
FROM gaps JOIN learned USING (id)
GROUP BY id, training_gaps, chosen
