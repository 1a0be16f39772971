"""Structured Streaming versions of the landing, bronze and silver jobs."""
