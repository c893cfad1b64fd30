"""Catalog registration of landed tables.

The event tables are registered before any data arrives: one partitioned
table over the routing sink, with a declared schema so it reads as empty
until the first commit, a view of all events, and one view of that per event
table, which filters its partition. Registration is idempotent.

Files that were rewritten replace landed ones by one change, that of the view
of all events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EVENT_TABLE_DDL = ("raw_event STRING, timestamp STRING, accept STRING, host STRING, user_agent STRING, "
                   "event_type STRING, topic_partition INT, topic_offset BIGINT, generation INT, table_name STRING")
LANDED_PARTITIONS = ("generation", "table_name")
LANDED_TABLE = "landed_events"
ALL_EVENTS = "game_events"


def register_external_table(spark: SparkSession, name: str, path: str, schema_ddl: str,
                            partitioned_by: tuple[str, ...] = (), stream_sink: bool = False) -> None:
    """Expose a Parquet folder as a catalog table, if not registered yet.

    Partitions that a batch job wrote are looked up each time this is called.
    The folder of a ``stream_sink`` lists its own files and needs no lookup.
    """
    parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet{parts} LOCATION '{path}'")
    if partitioned_by and not stream_sink:
        spark.catalog.recoverPartitions(name)


def register_event_tables(spark: SparkSession, sink: str, database: str,
                          database_location: str | None = None) -> None:
    """Create the database, the partitioned table over ``sink`` and the views of it.

    The database folder defaults to a sibling of the sink, so nothing is
    written to the session's local warehouse folder.
    """
    from eventide.plans.games import EVENT_COLUMNS, EVENT_TABLES
    location = database_location or f"{sink.rstrip('/').rsplit('/', 1)[0]}/catalog/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    register_external_table(spark, f"{database}.{LANDED_TABLE}", sink, EVENT_TABLE_DDL, LANDED_PARTITIONS, stream_sink=True)
    spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.{ALL_EVENTS} AS SELECT * FROM {database}.{LANDED_TABLE}")
    columns = ", ".join(EVENT_COLUMNS)
    for table in EVENT_TABLES:
        spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.{table} AS "
                  f"SELECT {columns} FROM {database}.{ALL_EVENTS} WHERE table_name = '{table}'")


def describe_tables(spark: SparkSession, database: str, tables: tuple[str, ...]) -> DataFrame:
    """(table_name, column_name, data_type) for each column of the named tables."""
    rows = [(t, c.name, c.dataType) for t in tables for c in spark.catalog.listColumns(f"{database}.{t}")]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string")


def replace_landed_events(spark: SparkSession, database: str, table: str, generation: int) -> None:
    """From now on read events of generations below ``generation`` from ``table``, all at once for every reader."""
    columns = ", ".join(c.name for c in spark.catalog.listColumns(f"{database}.{LANDED_TABLE}"))
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{ALL_EVENTS} AS SELECT {columns} FROM {database}.{table} UNION ALL "
              f"SELECT {columns} FROM {database}.{LANDED_TABLE} WHERE generation >= {int(generation)}")


def refresh(spark: SparkSession, database: str) -> None:
    spark.sql(f"REFRESH TABLE {database}.{LANDED_TABLE}")


def query_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Name DataFrames as temporary views and run SQL over them (CTEs included)."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)
