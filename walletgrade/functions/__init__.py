"""Column and SQL expression helpers that use only Spark built-in functions."""
