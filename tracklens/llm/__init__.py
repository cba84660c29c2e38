"""Operators for preparing training text: dedup, filtering, mixing, tokens, archives and vector search."""
