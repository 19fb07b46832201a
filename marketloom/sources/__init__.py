"""Readers and writers for input tables, provider responses, exports, databases and the result store."""
