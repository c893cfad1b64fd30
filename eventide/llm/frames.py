"""Helpers shared by the text operators: settled intermediate results and small Arrow batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import run_folder, work_root

ROWS_PER_BATCH = 1000


def small_batches(spark: SparkSession) -> SparkSession:
    """Send at most ``ROWS_PER_BATCH`` rows at once to Python, so very long texts fit in memory."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    current = int(spark.conf.get(key, "10000"))
    if current <= 0 or current > ROWS_PER_BATCH:
        spark.conf.set(key, str(ROWS_PER_BATCH))
    return spark


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder.

    Later steps read the stored rows, also after executors are lost, and row
    numbers given before this call no longer change.
    """
    work_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared work folder, and read back: smaller than a checkpoint."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def numbered(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` stored as Parquet with a number for each row, and the name of that column.

    Rows may repeat or lack a key, so a decision about single rows needs a
    number that stays the same however often the rows are read.
    """
    row = free_name(df, "row_number")
    return stored(df.withColumn(row, F.monotonically_increasing_id()), "numbered"), row


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it (Spark ignores case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def remainder(key: Column, parts: int) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo ``parts``; a null key counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % parts
