SELECT * EXCLUDE (burst, final_seq, settled_at) FROM event_time_bursts
