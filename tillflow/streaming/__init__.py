"""Streaming jobs: restartable Structured Streaming queries chained through topics."""
