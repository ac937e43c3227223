"""Structured Streaming jobs that incrementally update tables from case reports and releases."""
