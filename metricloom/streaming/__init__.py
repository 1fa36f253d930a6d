"""Structured Streaming jobs. Each job stores its checkpoint and tables under a single directory."""
