"""Data sources: Parquet exports, the CDC topic and the source database."""
