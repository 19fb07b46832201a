"""Shared Spark runtime utilities: session setup, scratch storage and small literal tables."""
