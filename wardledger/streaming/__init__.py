"""Structured Streaming jobs that incrementally update tables from the billing and visit feeds."""
