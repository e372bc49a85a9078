SELECT * EXCLUDE (opened_at, burst), conflation_timestamp::DATE AS run_day,
    opened_at::DATE < run_day AS carried_over
FROM arrival_bursts
