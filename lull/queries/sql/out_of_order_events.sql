SELECT seq, id, event_ts, previous_seq, previous_event_ts, -jump_us AS behind_us
FROM arrival_rows
WHERE jump_us < 0
