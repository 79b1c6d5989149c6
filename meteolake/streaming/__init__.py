"""Structured Streaming jobs: landing-to-lake ingestion, warehouse feeds and
incrementally maintained reports."""
