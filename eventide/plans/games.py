"""Game events: parse topic messages, route them to event tables, report on them.

A message body is parsed once for four fields read by exact key name, case
included. Malformed, cut-off or non-object bodies give four nulls instead of
failing, so they simply match no route. The destination table is looked up
in a literal map, which keeps routing inside generated code with no join and
no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eventide.functions.json import as_text, parse_once
from eventide.functions.numbers import total_micros
from eventide.functions.time import timestamp_text
from eventide.operators.profiling import describe_categorical

# The four fields read from each event body.
EVENT_SCHEMA = StructType([StructField("event_type", StringType()), StructField("Host", StringType()),
                           StructField("Accept", StringType()), StructField("User-Agent", StringType())])

# Event type -> event table.
ROUTES = {
    "purchase_sword": "sword_purchases",
    "purchase_knife": "knife_purchases",
    "join_guild": "guilds_joined",
    "sell_sword": "sword_sold",
    "sell_knife": "knife_sold",
    "leave_guild": "guild_left",
}
EVENT_TABLES = tuple(ROUTES.values())
EVENT_COLUMNS = ("raw_event", "timestamp", "accept", "host", "user_agent", "event_type")
DROPPED_OUTCOMES = ("default", "unknown_type", "missing_type", "malformed")


def parse_events(messages: DataFrame, schema: StructType = EVENT_SCHEMA) -> DataFrame:
    """Envelope columns plus ``doc``, the struct of the fields in ``schema`` read by exact key.

    A caller may name more fields than the usual four. Each body is parsed
    once however many filters and projections use its fields. A body that is
    not exactly one JSON object gives a null ``doc``.
    """
    return parse_once(messages.withColumn("_text", as_text("value")), "_text", schema, "doc").drop("_text")


def event_fields(messages: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Position and chosen fields of every message that is one JSON object.

    ``fields`` maps payload keys to output columns, whose values are text.
    """
    parsed = parse_events(messages, StructType([StructField(key, StringType()) for key in fields]))
    return parsed.filter(F.col("doc").isNotNull()).select(
        "partition", "offset", *(F.col("doc")[key].alias(name) for key, name in fields.items()))


def destination(event_type: Column) -> Column:
    routes = F.create_map(*[F.lit(x) for pair in ROUTES.items() for x in pair])
    return routes[event_type]


def event_rows(messages: DataFrame, keep_position: bool = False) -> DataFrame:
    """Messages shaped as landed event rows, with their destination table (null if dropped) and, if asked, their place in the topic."""
    parsed = parse_events(messages)
    position = [F.col(c).alias(f"topic_{c}") for c in ("partition", "offset") if keep_position]
    return parsed.select(
        as_text("value").alias("raw_event"), timestamp_text(F.col("timestamp")).alias("timestamp"),
        F.col("doc.Accept").alias("accept"), F.col("doc.Host").alias("host"),
        F.col("doc.`User-Agent`").alias("user_agent"), F.col("doc.event_type").alias("event_type"),
        destination(F.col("doc.event_type")).alias("table_name"), *position)


def routed_events(messages: DataFrame, keep_position: bool = False) -> DataFrame:
    """Rows for the six event tables only; everything else is dropped."""
    return event_rows(messages, keep_position).filter(F.col("table_name").isNotNull())


def extract_event_type(messages: DataFrame, event_type: str = "purchase_sword") -> DataFrame:
    """Landed rows of one event type (batch or stream input)."""
    return event_rows(messages).filter(F.col("event_type") == event_type).select(*EVENT_COLUMNS)


def filter_event_messages(messages: DataFrame, predicate: Column | None = None,
                          types: tuple[str, ...] = ("purchase_sword", "purchase_knife")) -> DataFrame:
    """Envelopes whose parsed body passes ``predicate`` (default: event type in ``types``).

    ``predicate`` is a Column over the parsed struct ``doc``; a caller may pass
    any Column, including a registered UDF, and malformed bodies never fail.
    """
    keep = predicate if predicate is not None else F.col("doc.event_type").isin(*types)
    return parse_events(messages).filter(F.coalesce(keep, F.lit(False))).drop("doc")


def events_for_host(messages: DataFrame, host: str = "user1.example.com",
                    event_type: str = "purchase_sword") -> DataFrame:
    return (event_rows(messages).filter((F.col("host") == host) & (F.col("event_type") == event_type))
            .select(*EVENT_COLUMNS))


def host_event_counts(messages: DataFrame) -> DataFrame:
    """Per (host, routed event type): number of messages, repeats included."""
    return (routed_events(messages).groupBy("host", "event_type")
            .agg(F.count(F.lit(1)).alias("events")))


def approx_distinct_hosts(messages: DataFrame, rsd: float = 0.008) -> DataFrame:
    return (parse_events(messages)
            .agg(F.approx_count_distinct("doc.Host", rsd).alias("hosts_estimate")))


def outcome(doc: Column) -> Column:
    """Where a message goes: one of the six tables, or why it was dropped."""
    et = doc["event_type"]
    return (F.when(doc.isNull(), F.lit("malformed"))
            .when(et.isNull(), F.lit("missing_type"))
            .when(destination(et).isNotNull(), destination(et))
            .when(et == "default", F.lit("default"))
            .otherwise(F.lit("unknown_type")))


def _all_of(spark: SparkSession, names: tuple[str, ...], column: str) -> DataFrame:
    return spark.createDataFrame([(n,) for n in names], f"{column} string")


def event_routing_audit(messages: DataFrame) -> DataFrame:
    """Messages per outcome; all ten outcomes are listed, summing to the input count."""
    counted = (parse_events(messages).groupBy(outcome(F.col("doc")).alias("outcome"))
               .agg(F.count(F.lit(1)).alias("messages")))
    names = _all_of(messages.sparkSession, EVENT_TABLES + DROPPED_OUTCOMES, "outcome")
    return (names.join(F.broadcast(counted), "outcome", "left")
            .select("outcome", F.coalesce("messages", F.lit(0)).cast("long").alias("messages")))


def event_type_counts(messages: DataFrame) -> DataFrame:
    """Messages per parsed event type; a null type is its own row."""
    return (parse_events(messages).groupBy(F.col("doc.event_type").alias("event_type"))
            .agg(F.count(F.lit(1)).alias("events")))


def landed_counts(landed: DataFrame) -> DataFrame:
    """Rows per event table over landed rows with a ``table_name`` column; all six listed."""
    counted = landed.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
    names = _all_of(landed.sparkSession, EVENT_TABLES, "table_name")
    return (names.join(F.broadcast(counted), "table_name", "left")
            .select("table_name", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")))


def describe_event_columns(messages: DataFrame, event_type: str = "purchase_sword") -> DataFrame:
    """Profile of each column of one landed event table."""
    return describe_categorical(extract_event_type(messages, event_type), EVENT_COLUMNS)


# Event types that add (+1) or remove (-1) an item or a membership.
HOLDINGS = {
    "swords": ("purchase_sword", "sell_sword"),
    "knives": ("purchase_knife", "sell_knife"),
    "guilds": ("join_guild", "leave_guild"),
}


def host_item_balance(messages: DataFrame) -> DataFrame:
    """Per host: swords and knives bought minus sold, guilds joined minus left, and routed events.

    One pass of conditional sums per host; a host sending a large share of
    all events is combined map-side before the shuffle.
    """
    routed = routed_events(messages)
    aggs = []
    for name, (plus, minus) in HOLDINGS.items():
        step = F.when(F.col("event_type") == plus, 1).when(F.col("event_type") == minus, -1).otherwise(0)
        aggs.append(F.sum(step).cast("long").alias(f"{name}_balance"))
    return routed.groupBy("host").agg(*aggs, F.count(F.lit(1)).alias("events"))


def host_sessions(messages: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Activity sessions per host: runs of routed events with no silence longer than the gap.

    Events are first reduced to one row per (host, minute) holding the first
    and last event time and the count; any silence longer than the gap
    (at least a minute) falls between such rows, so session boundaries are
    exact. The per-host ordering then works on at most one row per minute of
    activity, however many events a busy host sends.
    """
    routed = (parse_events(messages)
              .filter(destination(F.col("doc.event_type")).isNotNull() & F.col("doc.Host").isNotNull())
              .select(F.col("doc.Host").alias("host"), F.col("timestamp").alias("ts")))
    minutes = (routed.groupBy("host", F.date_trunc("minute", "ts").alias("minute"))
               .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n")))
    by_host = Window.partitionBy("host").orderBy("minute")
    gap = F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(by_host))
    starts = minutes.withColumn("new_session",
                                F.when(gap.isNull() | (gap > gap_minutes * 60 * 1_000_000), 1).otherwise(0))
    numbered = starts.withColumn("session", F.sum("new_session").over(
        by_host.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("long"))
    return (numbered.groupBy("host", "session")
            .agg(F.min("first_ts").alias("session_start"), F.max("last_ts").alias("session_end"),
                 F.sum("n").cast("long").alias("events"))
            .withColumn("seconds", (F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(1e6)))


def guild_memberships(messages: DataFrame) -> DataFrame:
    """Per host: guild memberships opened by a join and closed by the next leave.

    Messages are taken once per (partition, offset), in message-time order
    (ties by partition and offset). A join while outside a guild opens a
    membership; a leave while inside closes it. A join while inside, or a
    leave while outside, is counted as unmatched. Returns memberships (closed),
    member_seconds (their total length), unmatched_joins, unmatched_leaves,
    in_guild at the end and open_since, the start of a membership still open.

    Whether a host is inside a guild before an event depends only on whether
    its previous event was a join. The previous event is found within
    (host, minute) buckets, and across buckets from a summary row per bucket,
    so no step orders all events of one host in a single task: a busy host is
    split by time, and the per-host step sees one row per active minute.
    """
    events = (parse_events(messages)
              .filter(F.col("doc.event_type").isin("join_guild", "leave_guild") & F.col("doc.Host").isNotNull())
              .select(F.col("doc.Host").alias("host"), F.col("timestamp").alias("ts"), "partition", "offset",
                      (F.col("doc.event_type") == "join_guild").alias("is_join"),
                      F.date_trunc("minute", "timestamp").alias("bucket"))
              .dropDuplicates(["partition", "offset"]))
    order = [F.col("ts"), F.col("partition"), F.col("offset")]
    in_bucket = Window.partitionBy("host", "bucket").orderBy(*order)
    events = events.withColumn("prev_in_bucket", F.lag("is_join").over(in_bucket))
    last_of_bucket = (events.groupBy("host", "bucket")
                      .agg(F.max_by("is_join", F.struct(*order)).alias("last_is_join")))
    by_bucket = Window.partitionBy("host").orderBy("bucket")
    carried = last_of_bucket.select("host", "bucket", F.lag("last_is_join").over(by_bucket).alias("prev_bucket"))
    placed = events.join(carried, ["host", "bucket"], "inner")
    inside = F.coalesce(F.col("prev_in_bucket"), F.col("prev_bucket"), F.lit(False))
    micros = F.unix_micros("ts")
    opens = F.col("is_join") & ~inside
    closes = ~F.col("is_join") & inside
    per_host = placed.groupBy("host").agg(
        F.count(F.when(closes, 1)).alias("memberships"),
        F.coalesce(total_micros(F.when(closes, micros).when(opens, -micros)), F.lit(0)).alias("closed_less_opened"),
        F.count(F.when(F.col("is_join") & inside, 1)).alias("unmatched_joins"),
        F.count(F.when(~F.col("is_join") & ~inside, 1)).alias("unmatched_leaves"),
        F.max_by("is_join", F.struct(*order)).alias("in_guild"),
        F.max(F.when(opens, F.col("ts"))).alias("last_open"))
    open_since = F.when(F.col("in_guild"), F.col("last_open"))
    still_open = F.coalesce(F.unix_micros(open_since), F.lit(0))
    return per_host.select(
        "host", "memberships",
        ((F.col("closed_less_opened") + still_open).cast("long") / F.lit(1e6)).alias("member_seconds"),
        "unmatched_joins", "unmatched_leaves", "in_guild", open_since.alias("open_since"))


# Event type -> (item, +1 bought / -1 sold).
TRADES = {"purchase_sword": ("sword", 1), "sell_sword": ("sword", -1),
          "purchase_knife": ("knife", 1), "sell_knife": ("knife", -1)}


def item_trade_gaps(messages: DataFrame) -> DataFrame:
    """Per host and item: items bought and sold, sells matched first-in first-out, and holding times.

    Messages are taken once per (partition, offset), in message-time order
    (ties by partition and offset). Each sale is matched to the earliest
    unsold purchase; a sale with nothing held is unmatched. Returns bought,
    sold, matched, unmatched_sells, held (bought minus matched), and the mean
    and longest time in seconds between a matched purchase and its sale.

    With d = +1 per purchase and -1 per sale, the running total S and its
    running minimum m (starting at 0) give the unmatched sales so far as -m,
    so the k-th matched sale pairs with the k-th purchase. Running sums and
    minimums are computed within (host, item, minute) buckets and carried
    across buckets from one summary row per bucket, so no step orders all
    events of a busy host in one task; grouping by (host, item, k) then
    brings each purchase and its sale together.
    """
    kinds = F.create_map(*[F.lit(x) for k, (item, _) in TRADES.items() for x in (k, item)])
    signs = F.create_map(*[F.lit(x) for k, (_, sign) in TRADES.items() for x in (k, sign)])
    et = F.col("doc.event_type")
    events = (parse_events(messages)
              .filter(kinds[et].isNotNull() & F.col("doc.Host").isNotNull())
              .select(F.col("doc.Host").alias("host"), kinds[et].alias("item"), F.col("timestamp").alias("ts"),
                      "partition", "offset", signs[et].cast("long").alias("d"),
                      F.date_trunc("minute", "timestamp").alias("bucket"))
              .dropDuplicates(["partition", "offset"]))
    order = [F.col("ts"), F.col("partition"), F.col("offset")]
    keys = ["host", "item"]
    upto = Window.partitionBy(*keys, "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys, "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    in_bucket = (events
                 .withColumn("cs", F.sum("d").over(upto))
                 .withColumn("buys_in", F.sum(F.when(F.col("d") > 0, 1).otherwise(0)).over(upto))
                 .withColumn("cmin_prev", F.min("cs").over(before)))
    buckets = in_bucket.groupBy(*keys, "bucket").agg(
        F.sum("d").alias("total"), F.min("cs").alias("low"),
        F.sum(F.when(F.col("d") > 0, 1).otherwise(0)).alias("buys"))
    earlier = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry_sum = F.coalesce(F.sum("total").over(earlier), F.lit(0))
    carried = (buckets.withColumn("carry_sum", carry_sum)
               .withColumn("carry_min", F.min(F.col("carry_sum") + F.col("low")).over(earlier))
               .withColumn("buys_before", F.coalesce(F.sum("buys").over(earlier), F.lit(0)))
               .select(*keys, "bucket", "carry_sum", "carry_min", "buys_before"))
    placed = in_bucket.join(carried, [*keys, "bucket"], "inner")
    total = F.col("carry_sum") + F.col("cs")
    low_before = F.least(F.lit(0), F.coalesce(F.col("carry_min"), F.lit(0)),
                         F.coalesce(F.col("carry_sum") + F.col("cmin_prev"), F.lit(0)))
    low_after = F.least(low_before, total)
    buys_so_far = F.col("buys_before") + F.col("buys_in")
    sells_so_far = buys_so_far - total
    # A purchase and the sale that takes it have the same number; unmatched sales have none.
    number = F.when(F.col("d") > 0, buys_so_far).when(total >= low_before, sells_so_far + low_after)
    numbered = placed.select(*keys, number.alias("k"), F.when(F.col("d") > 0, F.unix_micros("ts")).alias("bought_at"),
                             F.when(F.col("d") < 0, F.unix_micros("ts")).alias("sold_at"))
    trades = numbered.groupBy(*keys, "k").agg(
        F.count("bought_at").alias("bought"), F.count("sold_at").alias("sold"),
        F.when(F.col("k").isNotNull(), F.max("sold_at") - F.max("bought_at")).alias("us"))
    # the mean is the whole microsecond total divided once, so it does not depend on summation order
    return trades.groupBy(*keys).agg(
        F.sum("bought").alias("bought"), F.sum("sold").alias("sold"), F.count("us").alias("matched"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("sold"))), F.lit(0)).alias("unmatched_sells"),
        (F.sum("bought") - F.count("us")).alias("held"),
        (total_micros(F.col("us")).cast("double") / F.nullif(F.count("us") * F.lit(1e6), F.lit(0.0))).alias("mean_hold_seconds"),
        (F.max("us") / F.lit(1e6)).alias("max_hold_seconds"))


def host_retention(messages: DataFrame) -> DataFrame:
    """Of the hosts first seen in a month, how many send messages again in each later month.

    Messages are reduced to one row per host and month before anything is
    ordered, so a busy host weighs no more than a quiet one.
    """
    active = (parse_events(messages).filter(F.col("doc.Host").isNotNull() & F.col("timestamp").isNotNull())
              .select(F.col("doc.Host").alias("host"), F.trunc("timestamp", "month").alias("month")).distinct())
    cohort = F.min("month").over(Window.partitionBy("host"))
    later = F.months_between("month", "cohort_month").cast("int")
    counted = (active.withColumn("cohort_month", cohort).groupBy("cohort_month", later.alias("months_after"))
               .agg(F.count(F.lit(1)).alias("active_hosts")))
    size = F.max(F.when(F.col("months_after") == 0, F.col("active_hosts"))).over(Window.partitionBy("cohort_month"))
    return counted.withColumn("cohort_hosts", size).select(
        "cohort_month", "months_after", "cohort_hosts", "active_hosts",
        (F.col("active_hosts") / F.col("cohort_hosts")).alias("retention"))
