"""Jobs and reports. Each is a function of ``(spark, data_dir, settings)`` that returns a DataFrame.

The ``*_sql`` modules provide independent DuckDB reference queries that the tests compare results against.
"""
