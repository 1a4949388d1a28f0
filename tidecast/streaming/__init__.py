"""Restartable Structured Streaming versions of the preparation and scoring steps."""
