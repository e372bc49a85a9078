WITH changes AS (
    SELECT opened_at AS instant, 1 AS step FROM arrival_bursts
    UNION ALL
    SELECT conflation_timestamp, -1 FROM arrival_bursts
    UNION ALL
    SELECT unnest(range(date_trunc('hour', opened_at), conflation_timestamp, INTERVAL 1 HOUR)), 0
    FROM arrival_bursts
), levels AS (
    SELECT instant, sum(sum(step)) OVER (ORDER BY instant)::BIGINT AS active
    FROM changes
    GROUP BY instant
)
SELECT date_trunc('hour', instant) AS hour_start, max(active) AS peak_active_timers,
    first(instant ORDER BY active DESC, instant) AS peak_at, min_by(active, instant) AS active_at_start
FROM levels
GROUP BY hour_start
HAVING peak_active_timers > 0
