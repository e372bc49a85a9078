SELECT id, burst AS record_no, row_number() OVER (PARTITION BY id, burst ORDER BY n) AS pos,
    seq, event_ts, total_events, final_seq, conflation_timestamp, pos = total_events AS is_final
FROM event_time_rows JOIN event_time_bursts USING (id, burst)
