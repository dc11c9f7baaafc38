"""Column builders: every function returns a native Spark Column expression."""
