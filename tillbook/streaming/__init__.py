"""Stored tables updated incrementally with Structured Streaming.

Facts can arrive months late and must still be included, so these streams use no watermarks. Each
either bounds its state by the number of keys in its result or keeps it in partitioned tables.
"""
