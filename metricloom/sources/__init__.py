"""Data sources and sinks: input tables, output tables, CSV exports, topics and servers."""
