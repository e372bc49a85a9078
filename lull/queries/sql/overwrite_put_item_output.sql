SELECT id, 'put_item' AS operation, 'conflated_events' AS table_name, first_event_timestamp,
    last_event_timestamp, total_events::VARCHAR AS event_count,
    coalesce(final_payload, 'null') AS final_payload, conflation_timestamp
FROM (
    SELECT id, total_events, final_payload,
        replace(strftime(COLUMNS('timestamp$'), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
    FROM event_time_bursts
)
