"""Structured Streaming jobs that update tables incrementally as files, pages and readings arrive."""
