"""Queries and jobs over a folder of stored tables.

Every function here takes ``(spark, folder)`` (plus optional parameters),
reads the tables it needs from ``folder`` and returns a DataFrame.  The
``*_SQL`` constants state the same results in plain SQL over the tables
registered as views under their names; the test suite runs them on DuckDB
and compares.
"""
