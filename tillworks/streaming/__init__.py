"""Structured Streaming versions of the cache and sales jobs.

Each has a `follow_...` function that takes streaming DataFrames from any source and keeps a destination up
to date, and a `stream_...` job that replays stored tables through that function in micro-batches.
"""
