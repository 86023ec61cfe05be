"""Geometry jobs for grid layers and zones: shape properties, overlaps and repair."""
