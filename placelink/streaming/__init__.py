"""Structured Streaming jobs that incrementally import, match and link incoming data."""
