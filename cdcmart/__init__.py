"""Spark pipelines that build warehouse tables, data quality checks and reports from banking CDC events."""

__version__ = "0.1.0"
