WITH outcomes AS (
    SELECT ms, ((SELECT count(*) FROM pushed) - sum(sum(saved)) OVER (ORDER BY ms))::BIGINT AS writes
    FROM (
        SELECT (gap_us + 999) // 1000 AS ms, 1 AS saved FROM arrival_rows WHERE gap_us IS NOT NULL
        UNION ALL
        SELECT 0, 0
    )
    GROUP BY ms
), budgets AS (
    SELECT budget_percent, (SELECT count(*) FROM pushed) * budget_percent // 100 AS allowed_records
    FROM unnest([50, 30, 25, 20, 10, 1]) AS percents(budget_percent)
)
SELECT budget_percent, allowed_records, min(ms) AS interval_ms, min_by(writes, ms) AS records
FROM budgets LEFT JOIN outcomes ON writes <= allowed_records
GROUP BY budget_percent, allowed_records
