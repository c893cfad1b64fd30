"""Distribution summaries computed on the cluster and returned as small tables.

Each works per group and keeps its intermediate results bounded by the
number of distinct values or bins, not by the number of input rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def histogram(df: DataFrame, group: str, value: Column, width: float) -> DataFrame:
    """Per group and bin of ``width``: count and density (count / (group total * width))."""
    bins = (df.groupBy(group, (F.floor(value / F.lit(width)) * F.lit(width)).cast("double").alias("bin_start"))
            .agg(F.count(F.lit(1)).alias("trips")))
    total = F.sum("trips").over(Window.partitionBy(group))
    return bins.withColumn("density", F.col("trips") / (total * F.lit(width)))


def density_curve(df: DataFrame, group: str, value: Column, upper: Column, points: int) -> DataFrame:
    """Gaussian kernel density per group on ``points`` evenly spaced x from 0 to ``upper``.

    The bandwidth is Scott's rule, ``s * n ** (-1/5)`` with the sample standard
    deviation ``s``. The input is first reduced to (value, weight) pairs, one
    per distinct value; group sizes and moments are window sums over that
    reduced table, whose size is bounded by the distinct values, not the
    input rows. Each distinct value is paired with every grid index by
    exploding a sequence, and the grid sums combine map-side before a small
    shuffle. Groups with fewer than two values, or no spread, give no rows.
    """
    weighted = (df.groupBy(group, value.alias("v"), upper.alias("upper"))
                .agg(F.count(F.lit(1)).alias("w")))
    per_group = Window.partitionBy(group)
    n = F.sum("w").over(per_group)
    s1 = F.sum(F.col("w") * F.col("v")).over(per_group)
    s2 = F.sum(F.col("w") * F.col("v") * F.col("v")).over(per_group)
    moments = weighted.select(group, "v", "upper", "w", n.alias("n"), s1.alias("s1"), s2.alias("s2"))
    spread = F.sqrt(F.try_divide(F.col("s2") - F.col("s1") * F.col("s1") / F.col("n"), F.col("n") - 1))
    stats = (moments.withColumn("s", spread)
             .filter((F.col("n") >= 2) & (F.col("s") > 0))
             .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))))
    last = points - 1
    # one row per (distinct value, grid point); the kernel is a plain column
    # expression, so it is compiled with the rest of the stage
    grid = stats.select(group, "upper", "n", "h", "w", "v",
                        F.explode(F.sequence(F.lit(0), F.lit(last))).alias("i"))
    x = F.col("upper") * F.col("i") / F.lit(float(last))
    kernel = F.col("w") * F.exp(-F.pow(x - F.col("v"), 2) / (F.lit(2.0) * F.col("h") * F.col("h")))
    sums = grid.groupBy(group, "upper", "n", "h", "i").agg(F.sum(kernel).alias("k"))
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    return sums.select(group, x.alias("x"), (F.col("k") / norm).alias("density"))


def box_summary(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Quartiles (linear interpolation), 1.5 IQR whiskers and outlier count per group."""
    window = Window.partitionBy(*groups)
    q = F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(window)
    quartiled = df.select(*groups, value, q.alias("q"))
    iqr = F.col("q")[2] - F.col("q")[0]
    low_fence = F.col("q")[0] - F.lit(1.5) * iqr
    high_fence = F.col("q")[2] + F.lit(1.5) * iqr
    inside = (F.col(value) >= low_fence) & (F.col(value) <= high_fence)
    return (quartiled.groupBy(*groups, "q")
            .agg(F.min(F.when(F.col(value) >= low_fence, F.col(value))).cast("double").alias("lower_whisker"),
                 F.max(F.when(F.col(value) <= high_fence, F.col(value))).cast("double").alias("upper_whisker"),
                 F.count(F.when(~inside, 1)).alias("outliers"))
            .select(*groups, F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q3"), "lower_whisker", "upper_whisker", "outliers"))


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: non-null count, distinct values, most frequent value (ties: smallest) and its count.

    Columns are unpivoted to (column, value) pairs and counted per value; the
    hot values of a column are combined map-side, and the per-column pick of
    the top value is an aggregate, so no column is ever gathered in one task.
    Columns without values report 0, 0, null, null.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("cell")).select("cell.*").filter(F.col("value").isNotNull())
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    best = F.struct(-F.col("n"), F.col("value"))
    summary = per_value.groupBy("column_name").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min_by(F.col("value"), best).alias("top"), F.min_by(F.col("n"), best).alias("freq"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (names.join(F.broadcast(summary), "column_name", "left")
            .select("column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                    F.coalesce("unique", F.lit(0)).cast("long").alias("unique"), "top", "freq"))
