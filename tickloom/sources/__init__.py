"""Data sources and sinks: input schemas, readers and output tables."""
