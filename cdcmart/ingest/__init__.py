"""Ingest broker messages into the landing zone and raw tables."""
