"""Data sources and storage: files, databases, lookups and stored tables."""
