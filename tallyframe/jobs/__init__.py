"""Batch jobs that ingest files from a landing directory into tables."""
