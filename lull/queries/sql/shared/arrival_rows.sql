SELECT *, count_if(starts) OVER w::BIGINT AS burst, n - max(n) FILTER (starts) OVER w AS before
FROM (
    SELECT *, row_number() OVER w AS n,
        epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER w) AS gap_us,
        coalesce(arrived_at > lag(arrived_at) OVER w + INTERVAL 30 SECOND, true) AS starts,
        epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w) AS jump_us,
        lag(event_ts) OVER w AS previous_event_ts, lag(seq) OVER w AS previous_seq,
        lead(arrived_at) OVER w AS next_arrival
    FROM pushed
    WINDOW w AS (PARTITION BY id ORDER BY arrived_at, seq)
)
WINDOW w AS (PARTITION BY id ORDER BY n)
