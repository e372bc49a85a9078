SELECT seq, id, timezone('UTC', event_ts) AS event_ts, timezone('UTC', arrived_at) AS arrived_at, payload
FROM object_events
WHERE id IS NOT NULL AND event_ts IS NOT NULL
