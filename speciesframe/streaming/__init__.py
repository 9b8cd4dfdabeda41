"""Incremental loading with Structured Streaming and idempotent merges."""
