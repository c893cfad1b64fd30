"""Input tables laid out as ``<tables_dir>/<name>.parquet`` (a file or a folder of parts)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventide.session import is_local_path, local_path

TRIPS = "trips"
STATIONS = "stations"
STATION_INFO = "station_info"
STATION_STATUS = "station_status"
ASSESSMENT_MESSAGES = "assessment_messages"
RETAKE_MESSAGES = "retake_messages"
ATTEMPT_EXPORTS = "attempt_exports"
GAME_MESSAGES = "game_messages"
WEB_REQUESTS = "web_requests"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch scan of one input table; filters and projections reach the Parquet reader."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a file stream with the table's own schema.

    A table stored as a folder is streamed directly; a single-file table is
    streamed from its parent folder with a file-name filter, because a file
    stream source needs a folder to watch.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_local_path(path) and not os.path.isdir(local_path(path)):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)
