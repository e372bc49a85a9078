SELECT * EXCLUDE (opened_at, burst), if(strlen(final_payload) <= 4096, 'delivered', 'refused') AS status
FROM arrival_bursts
