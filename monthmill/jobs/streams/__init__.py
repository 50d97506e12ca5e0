"""Streaming jobs that incrementally update tables from the raw sources."""
