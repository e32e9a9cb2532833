"""Readers and writers for article dumps, graph text and stored tables."""
