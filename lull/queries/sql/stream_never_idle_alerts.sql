SELECT id, opened_at, min(arrived_at) AS alerted_at, min_by(seq, n) AS alert_seq,
    min(before) + 1 AS pending_events
FROM arrival_rows JOIN arrival_bursts USING (id, burst)
WHERE arrived_at > opened_at + INTERVAL 300 SECOND
GROUP BY id, opened_at
