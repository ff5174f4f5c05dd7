"""Batch jobs that update stored tables or write exports. Each is safe to rerun after an interruption."""
