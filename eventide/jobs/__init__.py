"""Entry points: each takes ``(spark, tables_dir)``, reads the tables it needs
from ``<tables_dir>/<name>.parquet`` and returns one analysis as a DataFrame.

Modules also hold, as top-level constants, DuckDB SQL that states the same
result over the same tables; the test suite compares the two.
"""
