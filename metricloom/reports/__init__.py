"""Read-only reports that take DataFrames and return a single DataFrame."""
