"""End-to-end pipelines that chain the ingest and warehouse steps. Scheduling is handled externally."""
