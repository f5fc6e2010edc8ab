"""Structured Streaming ingestion of the metric stream."""
