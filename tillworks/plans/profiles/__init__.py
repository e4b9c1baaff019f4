"""Exact and approximate data profiles of the purchase lines."""
