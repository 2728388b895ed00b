"""Build, maintain and validate an analytics warehouse with plain PySpark.

``functions``  column expressions
``sources``    raw data readers and table storage
``operators``  domain-agnostic DataFrame building blocks
``plans``      the web shop's warehouse, composed from the three packages above
``streaming``  the same tables, kept up to date with Structured Streaming
"""

__version__ = "0.1.0"
