"""Batch jobs that modify stored tables or call external systems."""
