"""Data ingestion: full loads from CSV files and upserts of late-arriving corrections."""
