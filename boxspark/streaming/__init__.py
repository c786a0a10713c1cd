"""Structured Streaming jobs that incrementally update tables as pages, lines and forms arrive."""
