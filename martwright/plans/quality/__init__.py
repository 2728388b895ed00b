"""Data quality checks for the shop's datasets."""
