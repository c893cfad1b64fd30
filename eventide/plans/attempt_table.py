"""A table of the different attempts in a topic that grows with it.

A refresh parses only messages beyond the offsets that earlier ones have read,
and adds the attempts that are new. Reports read the table and never parse the
topic.

Each refresh writes to folders of its own. Only then does it add a line for
each partition to the log, which says what belongs to the table. What a refresh
left that broke off before that is never read, and the next one does its work.
Only one refresh may run at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from eventide.functions.json import IDENTITY, infer_object_schema, json_identity, parse_once
from eventide.plans.assessments import ATTEMPT_FIELDS, decode_messages
from eventide.sources.landing import land, write_parquet

_LOG = "refresh int, partition int, next_offset long, folder string"


def _lasting_type(declared: DataType | None, found: DataType) -> DataType:
    """The declared type with the fields that were found besides. These are text, so that they fit whatever comes later."""
    if declared is None:
        return StringType()
    if isinstance(declared, StructType) and isinstance(found, StructType):
        known = {f.name: f.dataType for f in declared.fields}
        extra = [StructField(f.name, StringType()) for f in found.fields if f.name not in known]
        types = {f.name: f.dataType for f in found.fields}
        return StructType([*(StructField(name, _lasting_type(kind, types.get(name, kind))) for name, kind in known.items()), *extra])
    if isinstance(declared, ArrayType) and isinstance(found, ArrayType):
        return ArrayType(_lasting_type(declared.elementType, found.elementType))
    return declared


def _log(spark: SparkSession, root: str) -> DataFrame:
    """The lines of all refreshes that were completed; none before the first."""
    try:
        return spark.read.schema(_LOG).parquet(f"{root}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LOG)


def read_attempt_table(spark: SparkSession, root: str) -> DataFrame | None:
    """(attempt, refresh, _identity) for every different attempt so far, with all keys that occurred; None before the first refresh."""
    folders = [row.folder for row in _log(spark, root).select("folder").distinct().collect()]
    return spark.read.option("mergeSchema", "true").parquet(*(f"{root}/{f}/attempts" for f in sorted(folders))) if folders else None


def refresh_attempts(messages: DataFrame, root: str) -> bool:
    """Bring the table at ``root`` up to date with a topic; False if the topic has nothing new.

    An attempt keeps the number of the refresh that first brought it, however
    often it is published again. Messages that hold no attempt are listed in
    ``rejected`` beside the attempts.
    """
    spark = messages.sparkSession
    # One line for each partition of the topic and refresh.
    known = _log(spark, root).groupBy("partition").agg(F.max("next_offset").alias("next"), F.max("refresh").alias("refresh")).collect()
    number = max((row.refresh for row in known), default=0) + 1
    new = messages
    if known:
        start = F.create_map(*(F.lit(x) for row in known for x in (row.partition, row.next)))
        new = messages.filter(F.col("offset") >= F.coalesce(start[F.col("partition")], F.lit(0)))
        if messages.filter(~F.col("partition").isin([row.partition for row in known])).isEmpty():
            # This filter reaches the scan, which then skips what is older than any of it.
            new = new.filter(F.col("offset") >= min(row.next for row in known))
    ends = {row.partition: row.next for row in new.groupBy("partition").agg((F.max("offset") + 1).alias("next")).collect()}
    if not ends:
        return False

    # Messages that arrive from now on are left to the next refresh.
    stop = F.create_map(*(F.lit(x) for pair in ends.items() for x in pair))
    folder = f"refresh-{number}-{uuid.uuid4().hex[:12]}"
    read = land(decode_messages(new.filter(F.col("offset") < stop[F.col("partition")])), f"{root}/{folder}/messages")
    schema = _lasting_type(StructType.fromDDL(ATTEMPT_FIELDS), infer_object_schema(read, "payload"))
    parsed = parse_once(read, "payload", schema, "attempt").withColumn(IDENTITY, json_identity(F.col("payload")))
    attempts = parsed.filter("attempt is not null").select("attempt", IDENTITY).dropDuplicates([IDENTITY])
    before = read_attempt_table(spark, root)
    if before is not None:
        attempts = attempts.join(before.select(IDENTITY), IDENTITY, "left_anti")
    write_parquet(attempts.select("attempt", F.lit(number).alias("refresh"), IDENTITY), f"{root}/{folder}/attempts")
    write_parquet(parsed.filter("attempt is null").select("partition", "offset"), f"{root}/{folder}/rejected")
    lines = spark.createDataFrame([(number, partition, end, folder) for partition, end in ends.items()], _LOG)
    write_parquet(lines.coalesce(1), f"{root}/log", "append")
    return True
