"""Data sources and sinks: input datasets, delivered files and the warehouse."""
