"""Batch jobs. Each takes DataFrames and an output path, and is safe to rerun after a failure."""
