"""Readers for tables and landing files, and storage for results."""
