"""The request log as a stream of event messages.

Stage one turns each new request into an event row and appends it to an
event table (a file sink with its own checkpoint). Stage two streams that
table into the events topic. Each stage commits through its own checkpoint,
so restarting either adds only what it has not yet committed.

``replay_requests`` runs the whole chain of the game: requests become messages
of a topic, and a second stream reads that topic into the event tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.requests import requests_to_events
from eventide.sources.topics import Topic, publish_stream
from eventide.streaming.routing import route_available
from eventide.streaming.sinks import land_stream


def land_request_events(requests_stream: DataFrame, events_path: str, checkpoint: str,
                        trigger: dict | None = None):
    return land_stream(requests_to_events(requests_stream), events_path, checkpoint, trigger)


def publish_request_events(spark: SparkSession, events_path: str, topic: Topic, checkpoint: str,
                           trigger: dict | None = None):
    schema = spark.read.parquet(events_path).schema
    events = spark.readStream.schema(schema).parquet(events_path)
    return publish_stream(events, topic, F.col("payload"), checkpoint, trigger)


def run_available(spark: SparkSession, requests_stream: DataFrame, root: str, topic: Topic) -> DataFrame:
    """Process every request available now through both stages; return the event table."""
    events_path = f"{root}/events"
    land_request_events(requests_stream, events_path, f"{root}/checkpoints/events").awaitTermination()
    publish_request_events(spark, events_path, topic, f"{root}/checkpoints/publish").awaitTermination()
    return spark.read.parquet(events_path)


def replay_requests(spark: SparkSession, requests_stream: DataFrame, root: str, topic: Topic,
                    max_per_trigger: int | None = None) -> None:
    """Publish the events of all requests available now, then land all that the topic holds in ``root``/tables.

    Both streams can be stopped and started again at any time. The second one
    takes at most ``max_per_trigger`` messages at once.
    """
    publish_stream(requests_to_events(requests_stream), topic, F.col("payload"), f"{root}/checkpoints/replay").awaitTermination()
    route_available(spark, topic, f"{root}/tables", f"{root}/checkpoints/tables", max_per_trigger)
