"""Column expressions. None require a shuffle, so they also work on streaming DataFrames."""
