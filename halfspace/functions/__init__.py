"""Column expressions composed of Spark built-ins, for both batch and streaming DataFrames."""
