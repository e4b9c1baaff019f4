"""Data marts: derived tables persisted for downstream jobs."""
