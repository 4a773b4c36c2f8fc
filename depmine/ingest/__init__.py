"""Ingest raw files and late-arriving data into typed, cleaned tables."""
