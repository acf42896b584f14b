"""Reusable DataFrame operators: skew-safe joins, interval joins, tree chains, keys, checks."""
