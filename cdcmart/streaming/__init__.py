"""Streaming jobs that update tables directly from the change feed."""
