"""Change history and point-in-time queries for customers and orders."""
