"""Batch jobs that keep a store's tables up to date. Each is safe to rerun after an interruption."""
