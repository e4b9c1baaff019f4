"""Detect and mask credentials using only built-in Spark functions."""
