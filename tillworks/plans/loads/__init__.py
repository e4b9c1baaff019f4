"""Loading, exporting and importing tables."""
