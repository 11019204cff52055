"""Column expressions for timestamps, measures and text, using only built-in Spark functions."""
