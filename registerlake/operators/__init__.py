"""Reusable DataFrame operators: keep-latest per key, lookups, ordered operations that split hot keys, distinct counts."""
