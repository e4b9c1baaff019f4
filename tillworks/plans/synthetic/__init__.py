"""Reproducible synthetic test data at any scale."""
