"""Route the game-event topic into six event tables, continuously.

One streaming query parses every message once and appends routed rows to a
single Parquet sink partitioned by generation and table name. One sink means
one commit log: a restart from the checkpoint adds every message exactly once,
and the six tables are views over the sink that prune to their own partition.

A generation is what the query lands under one number. Starting the query again
with the next number closes the one before, so its files can be rewritten
(``eventide.streaming.compaction``) while the query goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.plans.games import EVENT_COLUMNS, routed_events
from eventide.sources.catalog import LANDED_PARTITIONS, refresh, register_event_tables
from eventide.sources.topics import Topic, stream_topic
from eventide.streaming.sinks import land_stream


def start_routing(spark: SparkSession, topic: Topic, sink: str, checkpoint: str,
                  trigger: dict | None = None, max_per_trigger: int | None = None, generation: int = 0) -> StreamingQuery:
    """Start the routing stream; ``trigger`` defaults to processing what is available, then stopping."""
    rows = routed_events(stream_topic(spark, topic, max_per_trigger), keep_position=True).withColumn("generation", F.lit(generation))
    return land_stream(rows, sink, checkpoint, trigger, partition_by=LANDED_PARTITIONS)


def route_available(spark: SparkSession, topic: Topic, sink: str, checkpoint: str, max_per_trigger: int | None = None,
                    generation: int = 0) -> None:
    """Route everything the topic holds now and wait for it to be committed."""
    start_routing(spark, topic, sink, checkpoint, max_per_trigger=max_per_trigger, generation=generation).awaitTermination()


def route_and_register(spark: SparkSession, topic: Topic, sink: str, checkpoint: str, database: str) -> DataFrame:
    """Register the event tables (so they exist before data), route what is available, return the landed rows."""
    register_event_tables(spark, sink, database)
    route_available(spark, topic, sink, checkpoint)
    refresh(spark, database)
    return spark.table(f"{database}.game_events").select(*EVENT_COLUMNS, "table_name")
