"""Parquet tables maintained by the jobs, with idempotent batch writes."""
