"""Streaming jobs that incrementally update tables from responses, pages and requests."""
