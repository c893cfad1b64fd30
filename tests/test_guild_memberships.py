"""Guild memberships against a plain-Python state machine, on random event sequences.

The event sequences are generated for the test: two hosts, joins and leaves
a few seconds apart so minute boundaries and same-second ties are common.
"""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.plans import games
from eventide.sources.topics import ENVELOPE_SCHEMA

BASE = dt.datetime(2022, 3, 1, 23, 58, tzinfo=dt.timezone.utc)

sequences = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 400), st.booleans()),
                     min_size=1, max_size=40)


def _python(events):
    out = {}
    for host, second, offset, is_join in sorted(events, key=lambda e: (e[1], 0, e[2])):
        h = out.setdefault(host, {"inside": False, "open": None, "n": 0, "secs": 0.0, "uj": 0, "ul": 0})
        if is_join and not h["inside"]:
            h["inside"], h["open"] = True, second
        elif is_join:
            h["uj"] += 1
        elif h["inside"]:
            h["inside"], h["n"], h["secs"] = False, h["n"] + 1, h["secs"] + second - h["open"]
        else:
            h["ul"] += 1
    return {k: (v["n"], v["secs"], v["uj"], v["ul"], v["inside"], v["open"] if v["inside"] else None)
            for k, v in out.items()}


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(sequences)
def test_memberships_follow_the_state_machine(spark, seq):
    events = [(host, second, i, is_join) for i, (host, second, is_join) in enumerate(seq)]
    rows = [(None, json.dumps({"event_type": "join_guild" if j else "leave_guild", "Host": h}).encode(),
             "game-events", 0, i, BASE + dt.timedelta(seconds=s), 0) for h, s, i, j in events]
    messages = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    got = {r.host: (r.memberships, r.member_seconds, r.unmatched_joins, r.unmatched_leaves, r.in_guild,
                    None if r.open_since is None
                    else int((r.open_since - BASE.replace(tzinfo=None)).total_seconds()))
           for r in games.guild_memberships(messages).collect()}
    assert got == _python(events)


def _messages(spark, n, kind, seconds):
    """Made-up messages of one host, numbered by ``id``; ``kind`` and ``seconds`` are SQL for their type and time."""
    body = F.to_json(F.struct(F.expr(kind).alias("event_type"), F.lit("busy").alias("Host")))
    return spark.range(n).select(
        F.lit(None).cast("binary").alias("key"), body.cast("binary").alias("value"), F.lit("game-events").alias("topic"),
        F.lit(0).alias("partition"), F.col("id").alias("offset"), F.timestamp_seconds(F.expr(seconds)).alias("timestamp"),
        F.lit(0).alias("timestampType"))


def test_a_busy_host_has_more_memberships_than_a_long_can_sum_the_times_of(spark):
    start = int(BASE.timestamp())
    messages = _messages(spark, 14_001, "if(id % 2 = 0, 'join_guild', 'leave_guild')", f"{start} + id * 3")
    (row,) = games.guild_memberships(messages).collect()
    assert row[:6] == ("busy", 7_000, 21_000.0, 0, 0, True)
    assert row.open_since == BASE.replace(tzinfo=None) + dt.timedelta(seconds=42_000)


def test_the_mean_holding_time_is_right_where_a_long_cannot_hold_the_total(spark):
    years = 300 * 365 * 86_400
    messages = _messages(spark, 2_000, "if(id < 1000, 'purchase_sword', 'sell_sword')", f"if(id < 1000, id, id - 1000 + {years}) - 5000000000")
    (row,) = games.item_trade_gaps(messages).collect()
    assert (row.matched, row.mean_hold_seconds, row.max_hold_seconds) == (1_000, years, years)
