"""Incremental updates of stored results, using Structured Streaming and batch processing."""
