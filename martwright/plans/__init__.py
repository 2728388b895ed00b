"""Data warehouse jobs for the web shop.

A *job* is a function ``job(spark, source, ...)`` that reads the shop's tables from the ``source``
folder and returns a DataFrame. Jobs that write tables also take ``target``, the warehouse folder,
which defaults to a new scratch folder. Each job's ``.sql`` file is an independent reference
implementation in DuckDB SQL, and the tests compare the two results.
"""
