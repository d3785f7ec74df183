"""Readers with declared schemas, ingest (clean, deduplicate, quarantine)
and sinks for the prediction table."""
