"""Column expressions that use only Spark built-ins, so rows are never serialized to Python.

Expressions used in views are also available as SQL strings (``*_sql``), because only views defined
in SQL are re-resolved on every read.
"""
