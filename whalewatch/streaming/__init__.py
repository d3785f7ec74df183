"""Structured Streaming jobs: continuous ingest, payment state, daily rows,
first-event times and scoring at window close."""
