"""Readers for event files, message lines, typed tables and recorded logs."""
