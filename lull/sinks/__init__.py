"""Idempotent sinks for records, events and dead letters. Already written batches are skipped."""
