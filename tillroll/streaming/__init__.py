"""Structured Streaming jobs for landing folder ingestion and continuously updated reports."""
