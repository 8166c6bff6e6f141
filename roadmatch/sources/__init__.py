"""Readers and ingest jobs for the raw inputs of the matching service."""
