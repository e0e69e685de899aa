"""Ingestion, validation and maintenance of the input tables."""
