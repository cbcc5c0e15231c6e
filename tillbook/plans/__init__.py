"""Multi-step pipelines: the warehouse build and the full refresh from CSV files to predictions."""
