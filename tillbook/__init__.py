"""Retail profitability analytics on Spark: warehouse, data quality, inventory and margin risk."""

__version__ = "0.1.0"
