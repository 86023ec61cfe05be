"""Retail analytics built on grid assignment: grid profiles, brands, surroundings and distances."""
