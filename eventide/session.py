"""Session settings every job relies on, and the shared work folder for landed output."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

UTC = "UTC"

# Files that a task writing a partitioned table keeps open: all six event tables, and some more.
OPEN_FILES = "8"


def build_session(master: str | None = None, app_name: str = "eventide",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the jobs in this package.

    Adaptive execution is on so shuffle partition counts, skewed joins and
    broadcast conversions are decided from runtime statistics.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Make an existing session fit for the jobs.

    Hours, weekdays and timestamp text are all defined in UTC, so the session
    zone is pinned. In a JSON object with a repeated key the last value counts.
    Tasks that write a partitioned table keep a file open for each partition;
    otherwise they would hold all their rows in memory to sort them first.
    """
    for key, value in (("spark.sql.session.timeZone", UTC), ("spark.sql.variant.allowDuplicateKeys", "true"),
                       ("spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES)):
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


@contextmanager
def shuffle_tasks(spark: SparkSession, n: int) -> Iterator[None]:
    """Set the number of shuffle partitions for what starts meanwhile.

    A streaming query keeps the number it first started with, since its state is stored in as many parts.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def work_root(spark: SparkSession) -> str:
    """The shared folder where jobs land tables and keep stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir`` (or a checkpoint folder set on
    the context). Only a local session without one gets a fresh folder of its
    own, set as the context's checkpoint folder so ``DataFrame.checkpoint``
    and later calls use the same place.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="eventide-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path
