SELECT * EXCLUDE (written) FROM decoded_entries
