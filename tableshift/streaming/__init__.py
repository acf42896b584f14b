"""Structured Streaming loads that converge to the batch migration's tables."""
