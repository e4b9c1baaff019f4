"""Substring deduplication using relative Lempel-Ziv parsing. A shared passage is kept only in the first document."""
