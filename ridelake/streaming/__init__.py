"""Structured Streaming jobs: bounded file ingestion and streaming upserts."""
