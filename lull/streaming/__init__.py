"""Conflation of unbounded input with Structured Streaming."""
