"""DataFrame transformations that work on both the full history and a single micro-batch."""
