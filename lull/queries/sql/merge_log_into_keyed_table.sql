WITH logged AS (
    SELECT id, last_event_timestamp AS instant, event_count::VARCHAR AS total_events, final_payload,
        replace(strftime(COLUMNS('timestamp$'), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
    FROM decoded_entries
    WHERE sound
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY instant DESC, entry_no DESC) = 1
), stored AS (
    SELECT *, CASE WHEN regexp_full_match(last_event_timestamp,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{6})?[+-]([01]\d|2[0-3]):[0-5]\d')
        THEN timezone('UTC', try_cast(last_event_timestamp AS TIMESTAMPTZ)) END AS instant
    FROM stored_items
), decided AS (
    SELECT id, s, l,
        CASE WHEN s.id IS NULL THEN 'inserted' WHEN l.id IS NULL THEN 'untouched'
            WHEN l.instant <= s.instant THEN 'kept' ELSE 'updated' END AS merge_action,
        merge_action IN ('kept', 'untouched') AS stays
    FROM stored s FULL JOIN logged l USING (id)
)
SELECT id, merge_action,
    if(stays, s.last_event_timestamp, l.last_event_timestamp) AS last_event_timestamp,
    if(stays, s.total_events, l.total_events) AS total_events,
    if(stays, s.conflation_timestamp, l.conflation_timestamp) AS conflation_timestamp,
    if(stays, s.payload, l.final_payload) AS payload
FROM decided
