"""Column functions: pure Spark expressions, no Python per row."""
