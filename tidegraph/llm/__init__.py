"""Operators that turn raw text into training data: filtering, deduplication, mixing and tokenising.

The rest of the library does not depend on this subpackage. Its README describes every operator.
"""
