"""Formatting conversations as training windows with a loss mask."""
