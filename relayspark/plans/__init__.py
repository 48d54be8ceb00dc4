"""Jobs: each reads the service tables from a folder and returns a DataFrame.

Every job takes ``(spark, root)`` where ``root`` holds one
``<table>.parquet`` per table. Module constants ending in ``_SQL`` state the
same result in plain SQL over tables registered under their own names; the
test suite runs them on DuckDB and compares.
"""
