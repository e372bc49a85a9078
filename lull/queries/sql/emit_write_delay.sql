WITH delays AS (
    SELECT epoch_us(written) - epoch_us(conflation_timestamp) AS difference,
        (difference % 900000000 + 900000000) % 900000000 AS delay
    FROM decoded_entries
    WHERE sound AND written IS NOT NULL
)
SELECT (difference - delay) // 60000000 AS utc_offset_minutes, count(*) AS entries,
    count(*) FILTER (delay > 1000000) AS held_entries,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_us, max(delay) AS max_delay_us
FROM delays
GROUP BY utc_offset_minutes
