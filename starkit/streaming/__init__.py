"""Structured Streaming ingestion of session exports."""
