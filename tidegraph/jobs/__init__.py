"""Batch jobs that read files or tables and persist their results."""
