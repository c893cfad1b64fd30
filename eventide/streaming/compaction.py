"""Rewrite landed events from the many small files of a stream into few large ones.

The stream's own files are never touched, since its commit log lists them.
Rewritten events go to a new folder. Once their rows are known to be the same,
one change of a catalog view makes all readers use them. Only closed
generations are rewritten, so the stream may go on with the next one.
Files that are no longer read can be deleted when no running query needs them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.games import EVENT_COLUMNS, EVENT_TABLES
from eventide.sources.catalog import ALL_EVENTS, EVENT_TABLE_DDL, refresh, register_external_table, replace_landed_events
from eventide.sources.landing import write_parquet

ROWS_PER_FILE = 5_000_000


def _contents(events: DataFrame) -> dict[str, tuple[int, int, int]]:
    """(files, rows, sum of row hashes) of each event table: equal sums mean equal rows, repeats included."""
    digest = F.sum(F.xxhash64(*EVENT_COLUMNS, "topic_partition", "topic_offset", "generation").cast("decimal(38,0)"))
    found = events.groupBy("table_name", F.input_file_name().alias("file")).agg(F.count("*").alias("n"), digest.alias("digest"))
    found = found.groupBy("table_name").agg(F.count("*").alias("files"), F.sum("n").alias("n"), F.sum("digest").alias("digest"))
    return {row.table_name: (row.files, row.n, int(row.digest)) for row in found.collect()}


def compact_events(spark: SparkSession, database: str, folder: str, generation: int,
                   rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite all events of generations below ``generation`` into a new folder under ``folder``, and switch readers to it.

    The stream must have stopped, or run with ``generation`` or a later one.
    Returns (table_name, row_count, files_before, files_after) for each event
    table, empty ones included. No table gets more files than it had. If rows
    differ after writing, readers keep the old files and an error is raised.
    """
    refresh(spark, database)
    events = spark.table(f"{database}.{ALL_EVENTS}")
    closed = events.filter(F.col("generation") < generation)
    before, old = _contents(events), _contents(closed)

    # A large table is dealt over several tasks by its rows; each task writes one file a table.
    files = {table: min(n_files, -(-rows // rows_per_file)) for table, (n_files, rows, _) in old.items()}
    parts = F.create_map(*(F.lit(x) for pair in files.items() for x in pair)) if files else F.create_map(F.lit(""), F.lit(1))
    part = F.pmod(F.xxhash64("raw_event", "topic_partition", "topic_offset"), parts[F.col("table_name")])
    name = f"compacted_{uuid.uuid4().hex[:12]}"
    write_parquet(closed.repartition(max(1, sum(files.values())), "table_name", part), f"{folder}/{name}", partition_by=("table_name",))
    register_external_table(spark, f"{database}.{name}", f"{folder}/{name}", EVENT_TABLE_DDL, ("table_name",))

    new = _contents(spark.table(f"{database}.{name}"))
    if {t: c[1:] for t, c in new.items()} != {t: c[1:] for t, c in old.items()}:
        raise RuntimeError(f"{database}.{name} differs from the events it was made of; readers keep the old files")
    replace_landed_events(spark, database, name, generation)
    after = _contents(spark.table(f"{database}.{ALL_EVENTS}"))
    none = (0, 0, 0)
    return spark.createDataFrame(
        [(t, after.get(t, none)[1], before.get(t, none)[0], after.get(t, none)[0]) for t in EVENT_TABLES],
        "table_name string, row_count long, files_before long, files_after long")
