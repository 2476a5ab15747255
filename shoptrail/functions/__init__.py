"""Column expressions for batch and streaming queries, using only Spark's built-in functions."""
