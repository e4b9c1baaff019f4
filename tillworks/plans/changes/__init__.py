"""Inserts, merges and deletes on the relational tables."""
