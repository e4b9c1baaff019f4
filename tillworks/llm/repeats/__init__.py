"""Substring deduplication using external-memory suffix arrays."""
