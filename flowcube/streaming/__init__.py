"""Structured Streaming jobs: replay windows, live cubes, event-time windows, scoring."""
