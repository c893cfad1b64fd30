"""Landing DataFrames as Parquet tables and reading them back.

Writes go through Spark's commit protocol, so a lost executor only retries
its tasks and a failed job leaves no partial table. Reading a landed table
back also cuts the lineage for whatever is computed from it next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: Sequence[str] = ()) -> str:
    """Land ``df`` at ``path``. By default an existing table is never overwritten."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed table, including the committed output of a streaming file sink."""
    return spark.read.parquet(path)


def land(df: DataFrame, path: str, overwrite: bool = False,
         partition_by: Sequence[str] = ()) -> DataFrame:
    """Write, then return the table as read back from storage."""
    write_parquet(df, path, "overwrite" if overwrite else "errorifexists", partition_by)
    return read_parquet(df.sparkSession, path)
