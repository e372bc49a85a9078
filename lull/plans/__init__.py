"""End-to-end jobs, from raw input to stored output, composed of operators and sinks."""
