"""Incremental table maintenance for store and grid changes, which may arrive out of order."""
