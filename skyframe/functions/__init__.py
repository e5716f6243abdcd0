"""Column expressions used by the jobs; all built from Spark built-in functions."""
