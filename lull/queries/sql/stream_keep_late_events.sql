SELECT * EXCLUDE (burst, final_seq) FROM event_time_bursts
