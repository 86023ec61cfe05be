"""Data quality audits for the completeness and reliability of POI-to-grid matching."""
