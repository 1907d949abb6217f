"""Read-only reports, each transforming input DataFrames into a single result DataFrame."""
