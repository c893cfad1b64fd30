"""Message topics: bounded reads, streams and publishing.

A topic is either a Kafka topic (``format="kafka"``, with broker options) or
a Parquet table of message envelopes with Kafka's seven columns. Both read
into the same envelope schema, so every job downstream is the same.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.session import is_local_path, local_path, shuffle_tasks

ENVELOPE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")
ENVELOPE_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                   "timestamp timestamp, timestampType int")


@dataclass(frozen=True)
class Topic:
    """Where a topic lives. ``path`` holds envelope Parquet when ``format`` is ``parquet``.

    ``rows_per_file`` is the most messages that a Parquet file of the topic
    holds, if that is known; publishing keeps to it. A stream deals what it
    publishes over ``partitions`` partitions.
    """

    name: str
    format: str = "parquet"
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)
    rows_per_file: int | None = None
    partitions: int = 8

    @property
    def is_kafka(self) -> bool:
        return self.format == "kafka"

    @property
    def write_options(self) -> dict[str, str]:
        return {"maxRecordsPerFile": str(self.rows_per_file)} if self.rows_per_file else {}


def read_topic(spark: SparkSession, topic: Topic, start_offset: int | None = None,
               end_offset: int | None = None) -> DataFrame:
    """Bounded read between offsets (start inclusive, end exclusive), in every partition.

    With no offsets this is the whole topic from earliest to latest.
    """
    if topic.is_kafka:
        df = (spark.read.format("kafka").options(**topic.options).option("subscribe", topic.name)
              .option("startingOffsets", "earliest").option("endingOffsets", "latest").load()
              .select(*ENVELOPE_COLUMNS))
    else:
        df = spark.read.schema(ENVELOPE_SCHEMA).parquet(topic.path)
    if start_offset is not None:
        df = df.filter(F.col("offset") >= start_offset)
    if end_offset is not None:
        df = df.filter(F.col("offset") < end_offset)
    return df


def stream_topic(spark: SparkSession, topic: Topic, max_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a topic as a stream of envelopes, at most ``max_per_trigger`` of them in a batch.

    Files of a Parquet topic are read whole, so a limit needs a topic whose
    files are known to be small enough (``copy_in_small_files`` makes one).
    """
    if topic.is_kafka:
        reader = spark.readStream.format("kafka").options(**topic.options).option("subscribe", topic.name)
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.load().select(*ENVELOPE_COLUMNS)
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_per_trigger:
        files = max_per_trigger // topic.rows_per_file if topic.rows_per_file else 0
        if not files:
            raise ValueError(f"batches of {max_per_trigger} messages need a topic with files of at most as many")
        reader = reader.option("maxFilesPerTrigger", str(files))
    path = topic.path or ""
    if is_local_path(path) and os.path.isfile(local_path(path)):
        # a file stream watches a folder; a single-file topic is picked out of its folder by name
        folder, name = os.path.split(local_path(path))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def copy_in_small_files(spark: SparkSession, topic: Topic, path: str, rows_per_file: int) -> Topic:
    """A copy of all messages at ``path`` in Parquet files of at most ``rows_per_file`` messages."""
    copy = Topic(topic.name, path=path, rows_per_file=rows_per_file)
    read_topic(spark, topic).write.options(**copy.write_options).parquet(path)
    return copy


def _envelope(df: DataFrame, topic: Topic) -> DataFrame:
    """Keyless messages from ``value``, ``partition`` and ``offset``."""
    return df.select(F.lit(None).cast("binary").alias("key"), "value", F.lit(topic.name).alias("topic"), "partition", "offset",
                     F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))


def _for_broker(df: DataFrame, topic: Topic, value: Column) -> DataFrame:
    """Keyless messages for a Kafka sink: the broker assigns partitions and offsets."""
    return df.select(F.lit(None).cast("binary").alias("key"), value.cast("binary").alias("value"), F.lit(topic.name).alias("topic"))


def publish(df: DataFrame, topic: Topic, value: Column) -> None:
    """Publish one keyless message per row; offsets go on from the last in each partition.

    In a Parquet topic each writing task is a partition. Such a topic is
    filled either by this function or by one stream.
    """
    if topic.is_kafka:
        _for_broker(df, topic, value).write.format("kafka").options(**topic.options).save()
        return
    # The lower 33 bits of the generated id count the rows of a task.
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    following = _following_offsets(df.sparkSession, topic)
    start = F.create_map(*[F.lit(x) for pair in (following or {-1: 0}).items() for x in pair])
    placed = df.select(value.cast("binary").alias("value"), F.spark_partition_id().alias("partition"), place.alias("place"))
    messages = placed.withColumn("offset", F.col("place") + F.coalesce(start[F.col("partition")], F.lit(0)))
    _envelope(messages, topic).write.mode("append").options(**topic.write_options).parquet(topic.path)


def _following_offsets(spark: SparkSession, topic: Topic) -> dict[int, int]:
    """The next offset of every partition of a Parquet topic; none where nothing was published yet."""
    try:
        published = spark.read.schema(ENVELOPE_SCHEMA).parquet(topic.path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return {}
        raise
    last = published.groupBy("partition").agg(F.max("offset").alias("last")).filter("last is not null").collect()
    return {row.partition: row.last + 1 for row in last}


def _give_offsets(partition: tuple[int], messages: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Number the messages of one partition from where the last batch ended."""
    following = state.get[0] if state.exists else 0
    for part in messages:
        yield pd.DataFrame({"value": part["value"], "partition": partition[0], "offset": range(following, following + len(part))})
        following += len(part)
    state.update((following,))


def publish_stream(df: DataFrame, topic: Topic, value: Column, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Continuously publish one keyless message per row, exactly once per checkpoint.

    The Parquet topic is a file sink: its commit log makes a restarted query
    add each row once. Rows are dealt over the topic's partitions, and the
    next offset of each partition is part of the query's state, so that a
    restart goes on without gaps or repeats. A Kafka sink gives at-least-once
    delivery.
    """
    if topic.is_kafka:
        sink, messages = "kafka", _for_broker(df, topic, value)
    else:
        # All columns decide, so that equal messages don't meet in one partition.
        deal = F.pmod(F.xxhash64(value, *(F.col(c) for c, kind in df.dtypes if "map<" not in kind)), F.lit(topic.partitions))
        numbered = (df.select(value.cast("binary").alias("value"), deal.cast("int").alias("partition")).groupBy("partition")
                    .applyInPandasWithState(_give_offsets, "value binary, partition int, offset long", "following long",
                                            "append", GroupStateTimeout.NoTimeout))
        sink, messages = "parquet", _envelope(numbered, topic)
    writer = (messages.writeStream.format(sink).outputMode("append").option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    if topic.is_kafka:
        return writer.options(**topic.options).start()
    with shuffle_tasks(df.sparkSession, topic.partitions):
        return writer.options(**topic.write_options).start(topic.path)
