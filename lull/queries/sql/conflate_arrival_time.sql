SELECT * EXCLUDE (burst) FROM arrival_bursts
