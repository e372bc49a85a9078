SELECT id, max(arrived_at) + INTERVAL 30 SECOND AS conflation_timestamp, count(*) AS total_events,
    max_by(seq, n) AS emitted_seq, max_by(event_ts, n) AS emitted_event_ts,
    last(seq ORDER BY event_ts, seq) AS newest_seq, max(event_ts) AS newest_event_ts,
    last(payload ORDER BY n) IS DISTINCT FROM last(payload ORDER BY event_ts, seq) AS payload_differs
FROM arrival_rows
GROUP BY id, burst
HAVING emitted_event_ts < newest_event_ts
