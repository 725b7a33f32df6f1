"""Warehouse models: staging views, history tables, facts, marts and replicas."""
