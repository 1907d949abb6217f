"""Streaming and batch analytics for content engagement events, built on PySpark."""

__version__ = "0.1.0"
