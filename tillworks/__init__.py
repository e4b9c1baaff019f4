"""Spark jobs for a retail chain: loading, validation, reporting, document processing and cache state."""

__version__ = "0.1.0"
