SELECT seq, id, arrived_at, event_ts, previous_event_ts, jump_us AS difference_us
FROM arrival_rows
WHERE before % 10000 > 0 AND abs(jump_us) > 300000000
