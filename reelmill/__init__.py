"""Spark jobs for parsing, loading, reporting, feature preparation and model training on a film and TV catalogue."""

__version__ = "0.1.0"
