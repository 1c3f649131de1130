"""Structured Streaming variants of the import, posting and totals jobs."""
