"""Pure Python reference implementations of the jobs.

They process one event at a time and share no code with the library. Rows are dicts and timestamps
are integer microseconds since the epoch.
"""
