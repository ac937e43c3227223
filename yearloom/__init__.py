"""Spark jobs for entity-by-year tables: disease cases, emissions indicators and course plans."""

__version__ = "0.1.0"
