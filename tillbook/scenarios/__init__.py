"""Batch what-if analysis: adjust business levers, rescore all cases, and rank them for review."""
