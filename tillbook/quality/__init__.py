"""Data quality: declarative tests, integrity rules, profiling and reconciliation."""
