"""Shared test utilities: test data, brute-force reference implementations and result assertions."""
