"""JSON array files on storage, read as one row per array element.

Each file is read whole (a JSON array cannot be split mid-file), so work
spreads across files; within a file every element becomes its own row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.exports import export_elements, rejected_exports


def read_array_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: ``file_name`` and its whole text as ``body``."""
    return (spark.read.text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("body")))


def read_json_arrays(spark: SparkSession, path: str) -> DataFrame:
    """One row per element of every file that holds one JSON array: file, position, compact JSON."""
    files = read_array_files(spark, path).withColumnRenamed("file_name", "export_id")
    return export_elements(files).withColumnRenamed("export_id", "file_name")


def rejected_array_files(spark: SparkSession, path: str) -> DataFrame:
    """Files that are not one whole JSON array (cut off, not JSON, or a single object)."""
    files = read_array_files(spark, path).withColumnRenamed("file_name", "export_id")
    return rejected_exports(files).withColumnRenamed("export_id", "file_name")
