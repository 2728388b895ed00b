"""Analytical reports on the warehouse data."""
