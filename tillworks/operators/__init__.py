"""Reusable DataFrame operators. They take DataFrames and column names, and do not depend on specific tables or paths."""
