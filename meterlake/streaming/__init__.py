"""Structured Streaming: file and rate-limited sources, windowed aggregations, sinks and jobs."""
