"""Data sources and sinks: input datasets, message topics and stored tables."""
