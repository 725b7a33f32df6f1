"""Data quality checks for CDC data: source constraints, feed and landing audits, and reconciliation."""
