"""Column expression helpers for batch and streaming DataFrames."""
