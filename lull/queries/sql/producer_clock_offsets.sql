SELECT id, count(*) AS events, count(*) FILTER (abs(offset_us) > 300000000) AS outside_events,
    min(offset_us) AS min_offset_us,
    list(offset_us ORDER BY offset_us)[(count(*) + 1) // 2] AS median_offset_us,
    max(offset_us) AS max_offset_us,
    CASE WHEN median_offset_us > 300000000 THEN 'ahead' WHEN median_offset_us < -300000000 THEN 'behind'
        ELSE 'occasional' END AS verdict
FROM (SELECT id, epoch_us(event_ts) - epoch_us(arrived_at) AS offset_us FROM pushed)
GROUP BY id
HAVING outside_events > 0
