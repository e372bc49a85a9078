WITH spans AS (
    SELECT id, least(first_event_timestamp, last_event_timestamp) AS began,
        greatest(first_event_timestamp, last_event_timestamp) AS ended,
        event_count, final_payload, min(entry_no) AS entry_no
    FROM decoded_entries
    WHERE sound
    GROUP BY id, first_event_timestamp, last_event_timestamp, event_count, final_payload
), marked AS (
    SELECT *, coalesce(began > max(ended) OVER w + INTERVAL 30 SECOND, true) AS starts
    FROM spans
    WINDOW w AS (PARTITION BY id ORDER BY began ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT id, min(began) AS first_event_timestamp, max(ended) AS last_event_timestamp,
    sum(event_count)::BIGINT AS total_events,
    last(final_payload ORDER BY ended, entry_no) AS final_payload,
    max(ended) + INTERVAL 30 SECOND AS conflation_timestamp, count(*) AS merged_records
FROM (SELECT *, count_if(starts) OVER (PARTITION BY id ORDER BY began) AS chain FROM marked)
GROUP BY id, chain
