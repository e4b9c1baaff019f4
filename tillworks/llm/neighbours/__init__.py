"""Approximate nearest neighbour search by inner product over learned partitions."""
