"""Spark query plan utilities: lineage truncation, partitioning and skew handling."""
