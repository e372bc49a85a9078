SELECT *, count_if(starts) OVER (PARTITION BY id ORDER BY n)::BIGINT AS burst
FROM (
    SELECT *, row_number() OVER w AS n,
        coalesce(event_ts > lag(event_ts) OVER w + INTERVAL 30 SECOND, true) AS starts
    FROM pushed
    WINDOW w AS (PARTITION BY id ORDER BY event_ts, seq)
)
