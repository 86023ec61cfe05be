"""Lookup tables keyed by geohash, which other jobs and systems join to."""
