"""Restart behaviour of the streaming pipelines on small hand-built topics."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from eventide.plans import games
from eventide.plans.requests import requests_to_events
from eventide.sources import catalog
from eventide.sources.landing import write_parquet
from eventide.sources.topics import ENVELOPE_SCHEMA, Topic, copy_in_small_files, publish, publish_stream, read_topic, stream_topic
from eventide.streaming import compaction, counts, requests, routing
from eventide.streaming.compaction import compact_events

UTC = dt.timezone.utc


def _envelopes(spark, bodies, first_offset):
    # invented game event bodies for the test
    rows = [(None, None if b is None else json.dumps(b).encode(), "game-events", 0, first_offset + i,
             dt.datetime(2021, 1, 1, 0, 0, i, 250000, tzinfo=UTC), 0) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


FIRST = [{"event_type": "purchase_sword", "Host": "a"}, {"event_type": "join_guild", "Host": "b"},
         {"event_type": "default", "Host": "a"}, None]
SECOND = [{"event_type": "purchase_sword", "Host": "a"}, {"event_type": "sell_knife", "Host": "c"},
          {"event_type": "mystery"}]


def test_routing_tables_exist_before_data_and_restarts_add_each_message_once(spark, tmp_path):
    source, sink, ckpt = str(tmp_path / "topic"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    topic = Topic("game-events", path=source)
    catalog.register_event_tables(spark, sink, "stream_test_db")
    catalog.register_event_tables(spark, sink, "stream_test_db")          # idempotent
    assert spark.table("stream_test_db.sword_purchases").count() == 0     # empty before data

    _envelopes(spark, FIRST, 0).write.mode("append").parquet(source)
    routing.route_available(spark, topic, sink, ckpt)
    catalog.refresh(spark, "stream_test_db")
    assert spark.table("stream_test_db.sword_purchases").count() == 1
    routing.route_available(spark, topic, sink, ckpt)                     # restart, nothing new
    catalog.refresh(spark, "stream_test_db")
    assert spark.table("stream_test_db.game_events").count() == 2

    _envelopes(spark, SECOND, 100).write.mode("append").parquet(source)
    routing.route_available(spark, topic, sink, ckpt)
    catalog.refresh(spark, "stream_test_db")
    landed = spark.table("stream_test_db.game_events")
    batch = games.routed_events(spark.read.parquet(source))
    cols = ["raw_event", "timestamp", "accept", "host", "user_agent", "event_type", "table_name"]
    assert sorted(map(tuple, landed.select(*cols).collect())) == sorted(map(tuple, batch.select(*cols).collect()))
    assert spark.table("stream_test_db.knife_sold").first().timestamp == "2021-01-01 00:00:01.25"


def test_type_counts_carry_over_restarts(spark, tmp_path):
    source, ckpt = str(tmp_path / "topic"), str(tmp_path / "ckpt")
    topic = Topic("game-events", path=source)
    _envelopes(spark, FIRST, 0).write.mode("append").parquet(source)
    counts.start_type_counts(spark, topic, ckpt).awaitTermination()
    _envelopes(spark, SECOND, 100).write.mode("append").parquet(source)
    for _ in range(2):  # the second restart finds no new message
        counts.start_type_counts(spark, topic, ckpt).awaitTermination()
        got = {r.event_type: r.events for r in counts.current_type_counts(spark, ckpt).collect()}
        assert got == {"purchase_sword": 2, "join_guild": 1, "default": 1, None: 1, "sell_knife": 1, "mystery": 1}


def test_published_offsets_go_on_from_the_last(spark, tmp_path):
    topic = Topic("events", path=str(tmp_path / "topic"))
    for first in (0, 100, 200):
        bodies = spark.range(first, first + 50, numPartitions=3).selectExpr("cast(id as string) body")
        publish(bodies, topic, bodies["body"])
    rows = read_topic(spark, topic).selectExpr("partition", "offset", "cast(cast(value as string) as int) v").collect()
    assert len({(r.partition, r.offset) for r in rows}) == len(rows) == 150
    for partition in {r.partition for r in rows}:
        own = sorted((r.offset, r.v) for r in rows if r.partition == partition)
        assert [offset for offset, _ in own] == list(range(len(own)))
        assert [v for _, v in own] == sorted(v for _, v in own)
    assert read_topic(spark, topic, 0, 5).count() == 15


def test_request_stream_matches_batch_and_restarts_cleanly(spark, tmp_path):
    source, root = str(tmp_path / "requests"), str(tmp_path / "run")
    schema = ("request_id bigint, ts timestamp, method string, path string, remote_addr string, "
              "headers array<struct<name:string,value:string>>")
    # an invented request log for the test
    def batch(first):
        return spark.createDataFrame(
            [(first + i, dt.datetime(2021, 1, 1, tzinfo=UTC), "GET", p, "10.0.0.1",
              [{"name": "Host", "value": f"user{i}.example.com"}])
             for i, p in enumerate(["/", "/join_a_guild", "/nope", "/sell_a_knife?x"])], schema)
    batch(0).write.mode("append").parquet(source)
    topic = Topic("events", path=f"{root}/topic")
    stream = spark.readStream.schema(schema).parquet(source)
    requests.run_available(spark, stream, root, topic)
    batch(100).write.mode("append").parquet(source)
    requests.run_available(spark, spark.readStream.schema(schema).parquet(source), root, topic)
    events = requests.run_available(spark, spark.readStream.schema(schema).parquet(source), root, topic)
    want = requests_to_events(spark.read.parquet(source))
    assert sorted(map(tuple, events.collect())) == sorted(map(tuple, want.collect()))
    messages = spark.read.parquet(f"{root}/topic")
    assert messages.count() == want.count() == 6
    assert messages.filter(F.col("key").isNotNull()).count() == 0


def test_extract_event_type_is_the_same_for_stream_and_batch(spark, tmp_path):
    from eventide.sources.topics import stream_topic
    from eventide.streaming.sinks import land_stream
    source, out, ckpt = str(tmp_path / "topic"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _envelopes(spark, FIRST + SECOND, 0).write.mode("append").parquet(source)
    topic = Topic("game-events", path=source)
    land_stream(games.extract_event_type(stream_topic(spark, topic)), out, ckpt).awaitTermination()
    batch = games.extract_event_type(spark.read.parquet(source))
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == sorted(map(tuple, batch.collect()))
    assert spark.read.parquet(out).count() == 2


def test_compacted_tables_keep_their_rows_while_the_stream_goes_on(spark, tmp_path):
    sink, ckpt, database = str(tmp_path / "sink"), str(tmp_path / "ckpt"), "compaction_test_db"
    topic = Topic("game-events", path=str(tmp_path / "topic"), rows_per_file=2)
    catalog.register_event_tables(spark, sink, database)
    _envelopes(spark, FIRST + FIRST + SECOND, 0).coalesce(1).write.options(**topic.write_options).parquet(topic.path)
    routing.route_available(spark, topic, sink, ckpt, max_per_trigger=2)
    rows = lambda: sorted(map(tuple, spark.table(f"{database}.game_events").drop("generation").collect()), key=repr)
    catalog.refresh(spark, database)
    before = rows()
    assert len(before) == 6

    first = {r.table_name: r for r in compact_events(spark, database, str(tmp_path / "compacted"), 1).collect()}
    assert len(first) == 6 and first["sword_purchases"][1:] == (3, 3, 1) and first["guild_left"][1:] == (0, 0, 0)
    assert rows() == before

    # The stream goes on in the next generation, which later joins the rewritten files.
    _envelopes(spark, SECOND, 100).write.mode("append").options(**topic.write_options).parquet(topic.path)
    for generation in (1, 2):
        routing.route_available(spark, topic, sink, ckpt, generation=generation)
    catalog.refresh(spark, database)
    both = rows()
    expected = games.routed_events(spark.read.parquet(topic.path)).collect()
    assert [r[:6] for r in both] == sorted((tuple(r)[:6] for r in expected), key=repr)
    for _ in range(2):
        again = {r.table_name: r for r in compact_events(spark, database, str(tmp_path / "compacted"), 2, rows_per_file=1).collect()}
        assert rows() == both and again["sword_purchases"].row_count == 4
        assert all(r.files_after <= r.files_before for r in again.values())


def test_event_tables_are_written_without_sorting_their_rows(spark, tmp_path):
    database = "unsorted_test_db"
    catalog.register_event_tables(spark, str(tmp_path / "sink"), database)
    table = f"{database}.{catalog.LANDED_TABLE}"
    (plan,) = spark.sql(f"EXPLAIN INSERT INTO {table} SELECT * FROM {table}").first()
    assert "WriteFiles" in plan and "Sort" not in plan


def test_readers_keep_the_old_files_if_new_ones_differ(spark, tmp_path, monkeypatch):
    sink, database = str(tmp_path / "sink"), "broken_compaction_test_db"
    topic = Topic("game-events", path=str(tmp_path / "topic"))
    catalog.register_event_tables(spark, sink, database)
    _envelopes(spark, FIRST, 0).write.parquet(topic.path)
    routing.route_available(spark, topic, sink, str(tmp_path / "ckpt"))
    monkeypatch.setattr(compaction, "write_parquet", lambda df, path, **options: write_parquet(df.limit(1), path, **options))
    with pytest.raises(RuntimeError):
        compact_events(spark, database, str(tmp_path / "compacted"), 1)
    assert spark.table(f"{database}.game_events").count() == 2


def test_batches_have_at_most_so_many_messages(spark, tmp_path):
    topic = Topic("game-events", path=str(tmp_path / "topic"))
    _envelopes(spark, [{"event_type": "join_guild"}] * 57, 0).write.parquet(topic.path)
    with pytest.raises(ValueError):
        stream_topic(spark, topic, max_per_trigger=10)
    small = copy_in_small_files(spark, topic, str(tmp_path / "copy"), 10)
    sizes = []
    (stream_topic(spark, small, max_per_trigger=25).writeStream.foreachBatch(lambda df, _: sizes.append(df.count()))
     .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start().awaitTermination())
    assert sum(sizes) == 57 and max(sizes) <= 25


def test_streamed_messages_have_places_without_gaps(spark, tmp_path):
    """Made-up bodies, most of them equal. Both ways of publishing number them alike."""
    source, ckpt = str(tmp_path / "bodies"), str(tmp_path / "ckpt")
    topic = Topic("events", path=str(tmp_path / "topic"), rows_per_file=10, partitions=3)
    for start in (0, 100, 200):
        spark.range(start, start + 100).selectExpr("id", "if(id % 3 = 0, 'x', 'y') body").write.mode("append").parquet(source)
        for _ in range(2):  # the second start finds nothing new
            bodies = spark.readStream.schema("id long, body string").option("maxFilesPerTrigger", 1).parquet(source)
            publish_stream(bodies, topic, F.col("body"), ckpt).awaitTermination()
        places = {}
        for r in read_topic(spark, topic).collect():
            places.setdefault(r.partition, []).append(r.offset)
        assert sum(map(len, places.values())) == start + 100 and len(places) == 3
        assert all(sorted(offsets) == list(range(len(offsets))) for offsets in places.values())
    assert read_topic(spark, topic, 10, 30).count() == 60
    assert read_topic(spark, topic).groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] <= 10
