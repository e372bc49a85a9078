"""Reports and models for analysing traffic patterns and tuning settings."""
