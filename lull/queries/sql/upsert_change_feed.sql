WITH versions AS (
    SELECT id, burst AS put_no, total_events::VARCHAR AS total_events, final_payload AS payload,
        replace(strftime(COLUMNS('timestamp$'), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
    FROM arrival_bursts
    UNION ALL BY NAME
    SELECT *, 0 AS put_no FROM stored_items
)
SELECT id, put_no, if(lag(id) OVER w IS NULL, 'insert', 'replace') AS change_type,
    last_event_timestamp, total_events, conflation_timestamp, payload,
    lag(last_event_timestamp) OVER w AS old_last_event_timestamp,
    lag(total_events) OVER w AS old_total_events, lag(payload) OVER w AS old_payload
FROM versions
WINDOW w AS (PARTITION BY id ORDER BY put_no)
QUALIFY put_no > 0
