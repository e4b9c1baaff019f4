"""Shared utilities for the text operators: row keys, Arrow batches, text columns and model fitting."""
