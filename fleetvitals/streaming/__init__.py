"""Structured Streaming jobs that keep the history tables and reports up to date."""
