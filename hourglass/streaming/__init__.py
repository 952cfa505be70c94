"""Structured Streaming jobs: entries, monthly hours and the timeline kept current as exports arrive."""
