"""Whole jobs over a folder of tables: each function takes ``(spark, root)``
(and optional parameters) and returns a DataFrame."""
