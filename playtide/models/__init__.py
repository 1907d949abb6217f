"""Models trained on the engagement history with Spark."""
