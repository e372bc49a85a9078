WITH saved AS (
    SELECT *, greatest(timezone('UTC', timer_due), TIMESTAMP '2025-03-03 00:00:00') AS deadline
    FROM pending_state
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY saved_at DESC, state_no DESC) = 1
)
SELECT b.id,
    coalesce(timezone('UTC', s.first_event_timestamp), b.first_event_timestamp)
        AS first_event_timestamp,
    b.last_event_timestamp, b.total_events + coalesce(s.event_count, 0) AS total_events,
    b.final_payload, b.conflation_timestamp, if(s.id IS NULL, 'new', 'continued') AS origin
FROM arrival_bursts b LEFT JOIN saved s ON s.id = b.id AND b.burst = 1 AND b.opened_at <= s.deadline
UNION ALL
SELECT s.id, timezone('UTC', s.first_event_timestamp), timezone('UTC', s.last_event_timestamp),
    s.event_count, s.payload, s.deadline, 'restored'
FROM saved s ANTI JOIN arrival_bursts b ON s.id = b.id AND b.opened_at <= s.deadline
