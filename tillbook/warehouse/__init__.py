"""Warehouse models: staging tables, enriched facts and the six marts."""
