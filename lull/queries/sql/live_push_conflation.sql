SELECT * EXCLUDE (opened_at, last_at) FROM arrival_groups
