"""Relational operators built from Spark's own plan nodes."""
