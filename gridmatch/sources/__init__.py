"""Data sources and sinks: table schemas, files, CSV, JDBC and commit-versioned tables."""
