"""Structured Streaming jobs over a folder where raw log files land."""
