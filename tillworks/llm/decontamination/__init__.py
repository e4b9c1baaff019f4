"""Benchmark decontamination: find documents that contain a large part of a benchmark item, in any order."""
