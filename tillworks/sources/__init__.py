"""Utilities for reading tables and publishing results."""
