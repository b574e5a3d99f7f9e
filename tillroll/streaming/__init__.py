"""Structured Streaming jobs over the export feed."""
