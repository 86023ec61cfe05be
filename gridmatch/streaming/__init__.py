"""Structured Streaming jobs. Each stores its tables and checkpoint under a single path."""
