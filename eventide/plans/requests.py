"""Game server request log -> event messages.

Each request on a known game route becomes one event: its type and
description from the route, merged with every request header. The route
table is a literal map, so matching is an expression in generated code; the
same function serves the batch job and the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.headers import normalised_headers

# Game routes: path, event type, description (none for the default route).
GAME_ROUTES = (
    ("/", "default", None),
    ("/purchase_a_sword", "purchase_sword", "very good sword"),
    ("/purchase_a_knife", "purchase_knife", "very sharp knife"),
    ("/join_a_guild", "join_guild", "very nice group"),
    ("/sell_a_sword", "sell_sword", "goodbye sword"),
    ("/sell_a_knife", "sell_knife", "goodbye knife"),
    ("/leave_a_guild", "leave_guild", "goodbye guild"),
)
EVENT_METHODS = ("GET", "HEAD")


def _lookup(values: dict) -> F.Column:
    pairs = [F.lit(x) for item in values.items() for x in item]
    return F.create_map(*pairs)


def requests_to_events(requests: DataFrame) -> DataFrame:
    """One event per GET/HEAD request whose path (before any '?') is a game route."""
    types = _lookup({path: event for path, event, _ in GAME_ROUTES})
    descriptions = _lookup({path: text for path, _, text in GAME_ROUTES if text is not None})
    route = F.substring_index(F.col("path"), "?", 1)
    matched = (requests.filter(F.col("method").isin(*EVENT_METHODS))
               .select("request_id", "ts", types[route].alias("event_type"),
                       descriptions[route].alias("description"),
                       normalised_headers(F.col("headers")).alias("hdrs"))
               .filter(F.col("event_type").isNotNull()))
    fields = F.concat(
        F.array(F.struct(F.lit("event_type").alias("name"), F.col("event_type").alias("value"))),
        F.when(F.col("description").isNotNull(),
               F.array(F.struct(F.lit("description").alias("name"), F.col("description").alias("value"))))
        .otherwise(F.array().cast("array<struct<name:string,value:string>>")),
        F.col("hdrs"))
    event = F.map_from_entries(fields)
    return matched.select("request_id", "ts", "event_type", "description",
                          event["Host"].alias("host"), F.to_json(event).alias("payload"))
