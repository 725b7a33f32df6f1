"""Column expressions shared by all jobs: JSON fields, timestamps, monetary amounts and comparisons."""
