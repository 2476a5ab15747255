"""Models trained on the logs. Features are Spark aggregates, and training is distributed."""
