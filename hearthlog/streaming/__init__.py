"""Structured Streaming jobs. Late-arriving rows are never dropped."""
