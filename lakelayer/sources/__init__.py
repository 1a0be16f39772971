"""Readers: file sources, partition-scoped reads and stored layer tables."""
