"""Matching POIs and stores to the grids and trade zones that contain them."""
