"""Staging layer: raw tables with standardized names and units, one row per raw row."""
