"""Data sources and sinks: schemas, raw tables, CSV files and stored tables."""
