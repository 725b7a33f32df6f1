"""Readers for the change feed, landed rows and database extracts."""
