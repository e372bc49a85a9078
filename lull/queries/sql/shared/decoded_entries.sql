SELECT entry_no, item.id.s AS id, times[1] AS first_event_timestamp, times[2] AS last_event_timestamp,
    CASE WHEN regexp_full_match(item.event_count.n, '\d{1,9}')
        THEN nullif(try_cast(item.event_count.n AS BIGINT), 0) END AS event_count,
    item.final_payload.s AS final_payload, times[3] AS conflation_timestamp,
    id IS NOT NULL AND event_count IS NOT NULL AND final_payload IS NOT NULL
        AND list_count(times[1:3]) = 3 AS sound,
    times[4] AS written
FROM (
    SELECT *, [
        CASE WHEN text NOT LIKE '0000%' AND regexp_full_match(text,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{6})?[+-]([01]\d|2[0-3]):[0-5]\d')
        THEN timezone('UTC', try_cast(text AS TIMESTAMPTZ)) END
        FOR text IN [item.first_event_timestamp.s, item.last_event_timestamp.s,
            item.conflation_timestamp.s, written_local || '+00:00']
    ] AS times
    FROM put_item_log
)
