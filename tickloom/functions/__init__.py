"""Column expressions based on Spark built-in functions, for both batch and streaming DataFrames."""
