"""Game-event jobs over the ``game_messages`` topic table and the ``web_requests`` log."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans import games as plans
from eventide.plans.requests import requests_to_events as request_events
from eventide.session import prepare, run_folder
from eventide.sources import catalog
from eventide.sources.landing import land
from eventide.sources.tables import GAME_MESSAGES, WEB_REQUESTS, read_table, stream_table, table_path
from eventide.sources.topics import Topic, publish, read_topic
from eventide.streaming import counts as stream_counts
from eventide.streaming import requests as stream_requests
from eventide.streaming.routing import route_and_register

GAME_TOPIC = "game-events"
EVENTS_TOPIC = "events"

# Payload key -> column.
EVENT_FIELDS = {"event_type": "event_type", "Host": "host", "Accept": "accept", "User-Agent": "user_agent",
                "description": "description"}


def game_topic(tables_dir: str) -> Topic:
    return Topic(GAME_TOPIC, path=table_path(tables_dir, GAME_MESSAGES))


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_topic(spark, game_topic(tables_dir))


def _database(prefix: str = "game") -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def extract_event_type(spark: SparkSession, tables_dir: str, event_type: str = "purchase_sword") -> DataFrame:
    """Messages of one event type shaped as landed event rows."""
    return plans.extract_event_type(_messages(spark, tables_dir), event_type)


def filter_event_messages(spark: SparkSession, tables_dir: str,
                          types: tuple[str, ...] = ("purchase_sword", "purchase_knife")) -> DataFrame:
    """Envelopes whose parsed event type is in a set."""
    return plans.filter_event_messages(_messages(spark, tables_dir), types=types)


def events_for_host(spark: SparkSession, tables_dir: str, host: str = "user1.example.com",
                    event_type: str = "purchase_sword") -> DataFrame:
    """Landed rows of one event type sent by one host."""
    return plans.events_for_host(_messages(spark, tables_dir), host, event_type)


def host_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed events per host and event type."""
    return plans.host_event_counts(_messages(spark, tables_dir))


def approx_distinct_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct sending hosts, for very large topics."""
    return plans.approx_distinct_hosts(_messages(spark, tables_dir))


def event_routing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per routing outcome: six tables and four reasons to drop."""
    return plans.event_routing_audit(_messages(spark, tables_dir))


def describe_event_columns(spark: SparkSession, tables_dir: str, event_type: str = "purchase_sword") -> DataFrame:
    """Count, distinct values, top value and its frequency per column of one event table."""
    return plans.describe_event_columns(_messages(spark, tables_dir), event_type)


def route_game_events(spark: SparkSession, tables_dir: str, root: str | None = None,
                      database: str | None = None) -> DataFrame:
    """Stream the topic into the six event tables; return every landed row."""
    prepare(spark)
    root = root or run_folder(spark, "game_events")
    return route_and_register(spark, game_topic(tables_dir), f"{root}/tables", f"{root}/checkpoint",
                              database or _database())


def landed_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route the topic, then count the rows of each of the six event tables."""
    landed = route_game_events(spark, tables_dir)
    return plans.landed_counts(landed)


def register_event_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route the topic into registered tables and describe the six event tables."""
    prepare(spark)
    root = run_folder(spark, "game_events")
    database = _database()
    route_and_register(spark, game_topic(tables_dir), f"{root}/tables", f"{root}/checkpoint", database)
    catalog.register_event_tables(spark, f"{root}/tables", database)
    return catalog.describe_tables(spark, database, plans.EVENT_TABLES)


def stream_event_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of messages per event type from a checkpointed stream."""
    prepare(spark)
    checkpoint = run_folder(spark, "event_type_counts")
    stream_counts.start_type_counts(spark, game_topic(tables_dir), checkpoint).awaitTermination()
    return stream_counts.current_type_counts(spark, checkpoint)


def stream_hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and active hosts per hour from a checkpointed stream, late messages in their own hour."""
    prepare(spark)
    root = run_folder(spark, "hourly_activity")
    stream_counts.start_hourly_activity(spark, game_topic(tables_dir), f"{root}/seen", f"{root}/checkpoint").awaitTermination()
    return stream_counts.hourly_activity(spark.read.parquet(f"{root}/seen"))


def requests_to_events(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Build events from the request log, land them, and publish each payload to the events topic."""
    prepare(spark)
    root = root or run_folder(spark, "request_events")
    events = land(request_events(read_table(spark, tables_dir, WEB_REQUESTS)), f"{root}/events")
    publish(events, Topic(EVENTS_TOPIC, path=f"{root}/topic"), events["payload"])
    return events


def stream_requests_to_events(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The request log read as a stream, turned into events, landed and published."""
    prepare(spark)
    root = root or run_folder(spark, "request_event_stream")
    requests = stream_table(spark, tables_dir, WEB_REQUESTS)
    return stream_requests.run_available(spark, requests, root, Topic(EVENTS_TOPIC, path=f"{root}/topic"))


def replay_request_log(spark: SparkSession, tables_dir: str, root: str | None = None,
                       rows_per_batch: int = 1_000_000) -> DataFrame:
    """Publish the request log's events to a topic, land that topic in the event tables, and return the landed events.

    Both steps are streams. A table is streamed file by file, so the log is first copied in files of at most ``rows_per_batch`` rows.
    """
    prepare(spark)
    root, database = root or run_folder(spark, "request_replay"), _database()
    log = read_table(spark, tables_dir, WEB_REQUESTS)
    log.write.option("maxRecordsPerFile", rows_per_batch).parquet(f"{root}/log")
    topic = Topic(EVENTS_TOPIC, path=f"{root}/topic", rows_per_file=max(1, rows_per_batch // Topic.partitions))
    catalog.register_event_tables(spark, f"{root}/tables", database)
    requests = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/log")
    stream_requests.replay_requests(spark, requests, root, topic, rows_per_batch)
    catalog.refresh(spark, database)
    return spark.table(f"{database}.{catalog.ALL_EVENTS}").select(
        F.col("topic_partition").alias("partition"), F.col("topic_offset").alias("offset"),
        "event_type", "table_name", "host", "accept", "user_agent")


def host_item_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: swords and knives held, guild memberships, routed events."""
    return plans.host_item_balance(_messages(spark, tables_dir))


def host_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Per host: sessions of routed events split by more than 30 minutes of silence."""
    return plans.host_sessions(_messages(spark, tables_dir), gap_minutes)


def guild_memberships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: closed guild memberships and their total length, unmatched joins and leaves, open membership."""
    return plans.guild_memberships(_messages(spark, tables_dir))


def item_trade_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host and item: bought, sold, first-in first-out matched sales and how long items were held."""
    return plans.item_trade_gaps(_messages(spark, tables_dir))


def parse_event_fields(spark: SparkSession, tables_dir: str, fields: dict[str, str] | None = None) -> DataFrame:
    """Chosen payload fields of every message as columns; by default the usual four and the description."""
    return plans.event_fields(_messages(spark, tables_dir), fields or EVENT_FIELDS)


def host_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cohorts of hosts, and how many of each come back."""
    return plans.host_retention(_messages(spark, tables_dir))


# ---------------------------------------------------------------- DuckDB statements of the same results
# Bodies are parsed only when they are valid JSON objects; fields are read by exact key.

_PARSED = """WITH m AS (SELECT *, decode(value) AS body FROM game_messages),
p AS (SELECT *, CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' THEN body END AS doc FROM m),
e AS (SELECT *, doc IS NOT NULL AS parsed,
             doc ->> '$."event_type"' AS et, doc ->> '$."Host"' AS h, doc ->> '$."Accept"' AS acc,
             doc ->> '$."User-Agent"' AS ua FROM p),
r AS (SELECT *, CASE et WHEN 'purchase_sword' THEN 'sword_purchases' WHEN 'purchase_knife' THEN 'knife_purchases'
                        WHEN 'join_guild' THEN 'guilds_joined' WHEN 'sell_sword' THEN 'sword_sold'
                        WHEN 'sell_knife' THEN 'knife_sold' WHEN 'leave_guild' THEN 'guild_left' END AS tbl FROM e)"""

_ROW = """body AS raw_event,
          regexp_replace(strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H:%M:%S.%f'), '\\.?0+$', '') AS ts_text,
          acc AS accept, h AS host, ua AS user_agent, et AS event_type"""

EXTRACT_EVENT_TYPE_SQL = f"""{_PARSED} SELECT {_ROW} FROM r WHERE et = 'purchase_sword'"""

FILTER_EVENT_MESSAGES_SQL = f"""{_PARSED}
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM r
WHERE et IN ('purchase_sword', 'purchase_knife')"""

EVENTS_FOR_HOST_SQL = f"""{_PARSED} SELECT {_ROW} FROM r WHERE et = 'purchase_sword' AND h = 'user1.example.com'"""

HOST_EVENT_COUNTS_SQL = f"""{_PARSED} SELECT h AS host, et AS event_type, count(*) AS events FROM r
WHERE tbl IS NOT NULL GROUP BY 1, 2"""

EVENT_ROUTING_AUDIT_SQL = f"""{_PARSED},
o AS (SELECT CASE WHEN NOT parsed THEN 'malformed' WHEN et IS NULL THEN 'missing_type'
                  WHEN tbl IS NOT NULL THEN tbl WHEN et = 'default' THEN 'default' ELSE 'unknown_type' END AS outcome
      FROM r),
n AS (SELECT unnest(['sword_purchases', 'knife_purchases', 'guilds_joined', 'sword_sold', 'knife_sold',
                     'guild_left', 'default', 'unknown_type', 'missing_type', 'malformed']) AS outcome)
SELECT n.outcome, count(o.outcome) AS messages FROM n LEFT JOIN o USING (outcome) GROUP BY 1"""

LANDED_EVENT_COUNTS_SQL = f"""{_PARSED},
n AS (SELECT unnest(['sword_purchases', 'knife_purchases', 'guilds_joined', 'sword_sold', 'knife_sold',
                     'guild_left']) AS table_name)
SELECT n.table_name, count(r.tbl) AS row_count FROM n LEFT JOIN r ON r.tbl = n.table_name GROUP BY 1"""

STREAM_EVENT_TYPE_COUNTS_SQL = f"""{_PARSED} SELECT et AS event_type, count(*) AS events FROM r GROUP BY 1"""

ROUTE_GAME_EVENTS_SQL = f"""{_PARSED} SELECT {_ROW.replace('AS ts_text', 'AS "timestamp"')}, tbl AS table_name
FROM r WHERE tbl IS NOT NULL"""

DESCRIBE_EVENT_COLUMNS_SQL = f"""{_PARSED},
l AS (SELECT {_ROW.replace('AS ts_text', 'AS "timestamp"')} FROM r WHERE et = 'purchase_sword'),
c AS (UNPIVOT l ON raw_event, "timestamp", accept, host, user_agent, event_type INTO NAME column_name VALUE v),
f AS (SELECT column_name, v, count(*) AS n FROM c WHERE v IS NOT NULL GROUP BY 1, 2),
s AS (SELECT column_name, sum(n) AS cnt, count(*) AS uniq, arg_min(v, (-n, v)) AS top, max(n) AS freq
      FROM f GROUP BY 1),
names AS (SELECT unnest(['raw_event', 'timestamp', 'accept', 'host', 'user_agent', 'event_type']) AS column_name)
SELECT names.column_name, CAST(coalesce(cnt, 0) AS BIGINT) AS count, coalesce(uniq, 0) AS "unique", top, freq
FROM names LEFT JOIN s USING (column_name)"""


HOST_ITEM_BALANCE_SQL = f"""{_PARSED}
SELECT h AS host,
       CAST(sum(CASE et WHEN 'purchase_sword' THEN 1 WHEN 'sell_sword' THEN -1 ELSE 0 END) AS BIGINT) AS swords_balance,
       CAST(sum(CASE et WHEN 'purchase_knife' THEN 1 WHEN 'sell_knife' THEN -1 ELSE 0 END) AS BIGINT) AS knives_balance,
       CAST(sum(CASE et WHEN 'join_guild' THEN 1 WHEN 'leave_guild' THEN -1 ELSE 0 END) AS BIGINT) AS guilds_balance,
       count(*) AS events
FROM r WHERE tbl IS NOT NULL GROUP BY 1"""

HOST_SESSIONS_SQL = f"""{_PARSED},
ev AS (SELECT h AS host, "timestamp" AS ts FROM r WHERE tbl IS NOT NULL AND h IS NOT NULL),
g AS (SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY host ORDER BY ts)) AS gap FROM ev),
s AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 1800000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY host ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM g)
SELECT host, CAST(session AS BIGINT) AS session, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS seconds
FROM s GROUP BY host, session"""

GUILD_MEMBERSHIPS_SQL = f"""{_PARSED},
d AS (SELECT DISTINCT ON ("partition", "offset") * FROM r ORDER BY "partition", "offset"),
ev AS (SELECT h AS host, "timestamp" AS ts, "partition", "offset", et = 'join_guild' AS is_join FROM d
       WHERE et IN ('join_guild', 'leave_guild') AND h IS NOT NULL),
s AS (SELECT *, coalesce(lag(is_join) OVER (PARTITION BY host ORDER BY ts, "partition", "offset"), false) AS inside
      FROM ev),
h AS (SELECT host,
             count(*) FILTER (WHERE NOT is_join AND inside) AS memberships,
             coalesce(sum(epoch_us(ts)) FILTER (WHERE NOT is_join AND inside), 0) AS close_us,
             coalesce(sum(epoch_us(ts)) FILTER (WHERE is_join AND NOT inside), 0) AS open_us,
             count(*) FILTER (WHERE is_join AND inside) AS unmatched_joins,
             count(*) FILTER (WHERE NOT is_join AND NOT inside) AS unmatched_leaves,
             arg_max(is_join, (ts, "partition", "offset")) AS in_guild,
             max(ts) FILTER (WHERE is_join AND NOT inside) AS last_open
      FROM s GROUP BY host)
SELECT host, memberships,
       (close_us - open_us + coalesce(CASE WHEN in_guild THEN epoch_us(last_open) END, 0)) / 1e6 AS member_seconds,
       unmatched_joins, unmatched_leaves, in_guild, CASE WHEN in_guild THEN last_open END AS open_since
FROM h"""

ITEM_TRADE_GAPS_SQL = f"""{_PARSED},
d AS (SELECT DISTINCT ON ("partition", "offset") * FROM r ORDER BY "partition", "offset"),
ev AS (SELECT h AS host, CASE WHEN et LIKE '%sword' THEN 'sword' ELSE 'knife' END AS item, "timestamp" AS ts,
              "partition", "offset", CASE WHEN et LIKE 'purchase%' THEN 1 ELSE -1 END AS d
       FROM d WHERE et IN ('purchase_sword', 'sell_sword', 'purchase_knife', 'sell_knife') AND h IS NOT NULL),
s AS (SELECT *, sum(d) OVER w AS total, sum(CASE WHEN d > 0 THEN 1 ELSE 0 END) OVER w AS buys_so_far,
             least(0, coalesce(min(total) OVER (PARTITION BY host, item ORDER BY ts, "partition", "offset"
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS low_before
      FROM (SELECT *, sum(d) OVER w AS total FROM ev
            WINDOW w AS (PARTITION BY host, item ORDER BY ts, "partition", "offset" ROWS UNBOUNDED PRECEDING)) x
      WINDOW w AS (PARTITION BY host, item ORDER BY ts, "partition", "offset" ROWS UNBOUNDED PRECEDING)),
mk AS (SELECT *, CASE WHEN d > 0 THEN buys_so_far END AS buy_no,
             CASE WHEN d < 0 AND total >= low_before THEN buys_so_far - total + least(low_before, total) END AS match_no,
             d < 0 AND total < low_before AS unmatched FROM s),
holds AS (SELECT b.host, b.item, epoch_us(sl.ts) - epoch_us(b.ts) AS us
          FROM mk sl JOIN mk b ON sl.host = b.host AND sl.item = b.item AND sl.match_no = b.buy_no),
t AS (SELECT host, item, count(*) AS matched, sum(us)::DOUBLE / (count(*) * 1e6) AS mean_hold_seconds,
             max(us) / 1e6 AS max_hold_seconds
      FROM holds GROUP BY 1, 2),
c AS (SELECT host, item, count(*) FILTER (WHERE d > 0) AS bought, count(*) FILTER (WHERE d < 0) AS sold,
             count(*) FILTER (WHERE unmatched) AS unmatched_sells FROM mk GROUP BY 1, 2)
SELECT c.host, c.item, bought, sold, coalesce(matched, 0) AS matched, unmatched_sells,
       bought - coalesce(matched, 0) AS held, mean_hold_seconds, max_hold_seconds
FROM c LEFT JOIN t USING (host, item)"""

PARSE_EVENT_FIELDS_SQL = f"""{_PARSED}
SELECT "partition", "offset", et AS event_type, h AS host, acc AS accept, ua AS user_agent,
       doc ->> '$."description"' AS description FROM r WHERE parsed"""

HOST_RETENTION_SQL = f"""{_PARSED},
a AS (SELECT DISTINCT h, CAST(date_trunc('month', "timestamp" AT TIME ZONE 'UTC') AS DATE) AS m FROM r
      WHERE parsed AND h IS NOT NULL AND "timestamp" IS NOT NULL),
c AS (SELECT h, m, min(m) OVER (PARTITION BY h) AS cohort FROM a),
n AS (SELECT cohort, CAST(datediff('month', cohort, m) AS INT) AS after, count(*) AS active FROM c GROUP BY 1, 2)
SELECT cohort AS cohort_month, after AS months_after, max(active) FILTER (WHERE after = 0) OVER (PARTITION BY cohort),
       active AS active_hosts, active / max(active) FILTER (WHERE after = 0) OVER (PARTITION BY cohort) AS retention FROM n"""

STREAM_HOURLY_ACTIVITY_SQL = f"""{_PARSED},
d AS (SELECT DISTINCT "partition", "offset", date_trunc('hour', "timestamp") AS hour_start, h FROM r
      WHERE parsed AND "timestamp" IS NOT NULL)
SELECT hour_start, count(*) AS events, count(DISTINCT h) AS active_hosts FROM d GROUP BY 1"""
