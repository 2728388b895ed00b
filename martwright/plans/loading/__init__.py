"""Ingestion, repair and load monitoring for the raw tables."""
