"""Structured Streaming jobs over the daily deliveries of invoice lines."""
