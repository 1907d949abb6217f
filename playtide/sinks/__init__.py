"""Sinks for external systems: a key-value store, an HTTP receiver and a SQL database."""
