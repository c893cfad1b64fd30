"""A continuously updated count of game messages per event type.

The running counts live in the query's state store under its checkpoint,
so a restart resumes them. The aggregation is Spark's own streaming
aggregate: each micro-batch is pre-aggregated per task before its shuffle,
so a type carrying most of the traffic never lands whole in one task.

``current_type_counts`` reads the counts from there, also when no query runs.
Spark itself drops old versions of the state, so what is stored doesn't grow
with the number of triggers. ``publish_type_counts`` also sends the counts that
changed in each trigger (update mode) to a topic, keyed by event type, so a
compacted topic holds the latest count per type.

``start_hourly_activity`` lands what an hourly report needs of each message.
Messages may come any time late, and hosts are counted exactly, so the report
is made from the landed rows and not from state that would have to be kept forever.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.plans.games import event_type_counts, parse_events
from eventide.session import shuffle_tasks
from eventide.sources.topics import Topic, stream_topic
from eventide.streaming.sinks import land_stream

# Each task sends one row for each event type, so a few tasks can add them up at any size.
STATE_TASKS = 4


def start_type_counts(spark: SparkSession, topic: Topic, checkpoint: str, trigger: dict | None = None,
                      max_per_trigger: int | None = None) -> StreamingQuery:
    """Count the messages of each event type; the counts are kept under ``checkpoint``."""
    counts = event_type_counts(stream_topic(spark, topic, max_per_trigger))
    with shuffle_tasks(spark, STATE_TASKS):
        return (counts.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True})).start())


def current_type_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The counts after the last completed trigger."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.*", "value.*").toDF("event_type", "events")


def start_hourly_activity(spark: SparkSession, topic: Topic, table: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Land position, hour and host of every message that is one JSON object."""
    seen = parse_events(stream_topic(spark, topic)).filter(F.col("doc").isNotNull() & F.col("timestamp").isNotNull())
    rows = seen.select("partition", "offset", F.date_trunc("hour", "timestamp").alias("hour_start"),
                       F.col("doc.Host").alias("host"))
    return land_stream(rows, table, checkpoint, trigger)


def hourly_activity(landed: DataFrame) -> DataFrame:
    """Events and distinct hosts per hour; a message delivered again counts once."""
    messages = landed.dropDuplicates(["partition", "offset"])
    return messages.groupBy("hour_start").agg(F.count(F.lit(1)).alias("events"),
                                              F.count_distinct("host").alias("active_hosts"))


def publish_type_counts(spark: SparkSession, topic: Topic, counts_topic: Topic, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Publish changed counts as messages keyed by event type (Kafka sink, update mode)."""
    counts = event_type_counts(stream_topic(spark, topic))
    messages = counts.select(F.col("event_type").cast("binary").alias("key"),
                             F.to_json(F.struct("event_type", "events")).cast("binary").alias("value"),
                             F.lit(counts_topic.name).alias("topic"))
    return (messages.writeStream.format("kafka").options(**counts_topic.options).outputMode("update")
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())
