"""Draw documents so that together they resemble a target corpus, by importance resampling.

Features are runs of words, hashed into buckets. A bucket gains weight if the
target has more of it than the documents. A document's weight is the mean over
its features, and noise from the Gumbel distribution turns picking the highest
scores into drawing in proportion to the weights.

Documents share many lines, such as menus and licences. So texts are cut into
lines, each distinct line's features are counted once, and the counts are
multiplied by how often the line occurs. Runs of words that reach over a line's
end are added from the documents themselves.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.frames import small_batches, stored
from eventide.sources.tables import read_table

LONGEST_RUN = 1
BUCKETS = 10_000
PERCENT = 10
LEAST_WORDS = 20
SEED = "2024"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SMALL = str.maketrans(_UPPER, _LOWER)
# Words are made of digits, letters and everything beyond ASCII.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: Column) -> Column:
    """The words of a text in order, with A-Z in lower case."""
    return F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), _BETWEEN), "")


def features_of(words: Column, longest: int, buckets: int) -> Column:
    """The bucket of every run of 1 to ``longest`` words."""
    def runs(n: int) -> Column:
        starts = F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.array_join(F.slice(words, i, n), " "))

    return F.transform(F.concat(words, *map(runs, range(2, longest + 1))),
                       lambda run: (F.crc32(run.cast("binary")) % buckets).cast("int"))


def runs_over_lines(text: str, longest: int) -> Iterator[str]:
    """Every run of 2 to ``longest`` words that begins in one line and ends in a later one."""
    before: list[str] = []
    for line in text.translate(_SMALL).split("\n"):
        words = _WORD.findall(line)
        near = before + words[:longest - 1]
        for start in range(len(before)):
            for stop in range(len(before) + 1, min(start + longest, len(near)) + 1):
                yield " ".join(near[start:stop])
        before = (before + words)[1 - longest:]


def _bucket_sizes(features: DataFrame, buckets: int) -> np.ndarray:
    """The sum of ``n`` in each bucket, from rows of (features, n)."""
    sums = features.select(F.explode("features").alias("bucket"), "n").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return out


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, rounded down."""
    size, target_size = (float(x.sum()) + len(x) for x in (own, target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * size / ((s + 1.0) * target_size)))
                     for s, t in zip(own.tolist(), target.tolist(), strict=True)], np.int64)


def ranked(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` stored in ``order``, with the place of each row, from 1 on, as ``rank``.

    Rows are sorted in ranges over many tasks. The place in a range and the
    rows before that range together give the rank.
    """
    rows = stored(df.orderBy(*order).withColumn("rank", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("rank", 33)
    sizes = rows.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    # One row for each task of the sort.
    starts = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("start"))
    return rows.withColumn("part", part).join(F.broadcast(starts), "part").withColumn(
        "rank", F.col("rank").bitwiseAND((1 << 33) - 1) + F.col("start") + 1).drop("part", "start")


def resample(docs: DataFrame, target: DataFrame, key_col: str = "doc_id", text_col: str = "text", target_col: str = "text",
             longest: int = LONGEST_RUN, buckets: int = BUCKETS, percent: int = PERCENT, least_words: int = LEAST_WORDS,
             seed: str = SEED) -> DataFrame:
    """(key, n_features, weight, score, rank) for every row of ``docs``; ``rank`` is null for those not drawn.

    Of the texts with at least ``least_words`` words, ``percent`` in a hundred
    are drawn, those of the highest scores; ties go to the smaller key. The
    noise depends on ``seed`` and the key alone. A null or empty text has no
    features and weight 0. A null key counts as empty text and comes last in
    ties. Rows that repeat a key count on their own. Other columns are not read.
    """
    spark = small_batches(docs.sparkSession)
    named = docs.select(F.col(key_col).alias("key"), F.col(text_col).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: line != "")
    # Two hashes tell lines apart in any corpus.
    name = lambda line: F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"))
    over = F.array().cast("array<int>")
    if longest > 1:
        over = F.transform(F.arrow_udf(lambda texts: pa.array(
            [list(runs_over_lines(text or "", longest)) for text in texts.to_pylist()], pa.list_(pa.string())),
            "array<string>")("text"), lambda run: (F.crc32(run.cast("binary")) % buckets).cast("int"))
    rows = stored(named.select(F.monotonically_increasing_id().alias("row"), "key",
                               F.transform(lines, name).alias("lines"), over.alias("features")), "lines-of-texts")
    distinct = named.select(F.explode(lines).alias("line")).groupBy("line").agg(F.count("*").alias("n"))
    distinct = distinct.select(name(F.col("line")).alias("name"), "n", words_of(F.col("line")).alias("words"))
    distinct = stored(distinct.select("name", "n", F.size("words").alias("size"),
                                      features_of(F.col("words"), longest, buckets).alias("features")), "distinct-lines")

    own = _bucket_sizes(distinct, buckets)
    if longest > 1:
        own += _bucket_sizes(rows.withColumn("n", F.lit(1)), buckets)
    wanted = _bucket_sizes(target.select(features_of(words_of(F.col(target_col)), longest, buckets).alias("features"),
                                         F.lit(1).alias("n")), buckets)
    gains = spark.sparkContext.broadcast(bucket_gains(own, wanted))

    def add_up(lists: pa.Array) -> pa.Array:
        sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        total = np.append(0, np.cumsum(gains.value[lists.flatten().to_numpy(zero_copy_only=False)]))
        return pa.array(total[ends] - total[ends - sizes])

    gain = F.arrow_udf(add_up, "long")
    known = distinct.select("name", F.col("size").alias("words"), F.size("features").alias("n_features"), gain("features").alias("gain"))
    inside = (rows.select("row", F.explode("lines").alias("name")).join(known, "name").groupBy("row")
              .agg(*(F.sum(c).alias(c) for c in ("words", "n_features", "gain"))))
    both = lambda c, more: (F.coalesce(inside[c], F.lit(0)) + more).cast("long").alias(c)
    weighed = rows.join(inside, "row", "left").select(
        rows["row"], "key", both("words", F.lit(0)), both("n_features", F.size("features")), both("gain", gain("features")))
    weight = F.when(F.col("n_features") > 0, F.expr("(gain - pmod(gain, n_features)) div n_features")).otherwise(0)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))).cast("binary"), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    scored = weighed.withColumn("weight", weight.cast("long")).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))).cast("long"))

    enough = F.col("words") >= least_words
    placed = ranked(scored.withColumn("enough", enough), F.desc("enough"), F.desc("score"), F.asc_nulls_last("key"), F.asc("row"))
    drawn = placed.filter("enough").count() * percent // 100
    return placed.select(F.col("key").alias(key_col), "n_features", "weight", "score",
                         F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn so that their words resemble those of the benchmark items, with the weights of all."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
