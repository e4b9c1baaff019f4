"""Integrity checks of the raw tables."""
