"""Structured Streaming ingestion of performance deliveries."""
