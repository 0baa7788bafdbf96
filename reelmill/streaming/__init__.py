"""Structured Streaming versions of the catalog jobs, for continuously arriving input."""
