"""Data sources and sinks: schemas, topics, stores and job outputs."""
