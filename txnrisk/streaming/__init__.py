"""Structured Streaming jobs: scoring, enrichment, live history and monitoring."""
