SELECT id, * EXCLUDE (id, sound, written), count(*) OVER (PARTITION BY id) AS puts
FROM decoded_entries
WHERE sound
QUALIFY entry_no = max(entry_no) OVER (PARTITION BY id)
