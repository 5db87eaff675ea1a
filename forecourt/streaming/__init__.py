"""Structured Streaming jobs that incrementally update stored tables as leads and sales arrive."""
