"""Cargo scans: quality checks, aggregations and container matching."""
