"""Structured Streaming jobs that keep persisted graph results up to date."""
