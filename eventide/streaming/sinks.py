"""Landing a streaming DataFrame as a Parquet table.

The file sink keeps a commit log next to the data; together with the
query's checkpoint it makes a restart add every input row exactly once.
Readers that load the folder as a table see only committed files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def land_stream(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Append ``df`` to Parquet at ``path``; ``trigger`` defaults to processing what is available, then stopping.

    Pass ``{"processingTime": "10 seconds"}`` (or similar) to keep the query running.
    """
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start(path)
