"""Structured Streaming jobs that read from a landing folder and incrementally update store tables."""
