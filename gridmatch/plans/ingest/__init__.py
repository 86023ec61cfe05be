"""Ingest data from databases, supplier files and raw feeds, and quarantine invalid records."""
