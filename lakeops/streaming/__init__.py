"""Structured Streaming jobs for file ingestion and incremental table updates."""
