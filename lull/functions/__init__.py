"""Column expressions for JSON and timestamps, all independent of the session time zone."""
