"""Structured Streaming jobs: landing-folder ingest, stream cleaning and counts."""
