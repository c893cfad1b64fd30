"""Relational building blocks: ranking, bounded broadcast joins, repeated keys.

Everything here composes built-in DataFrame operators, so Catalyst keeps
predicate pushdown, column pruning and partial (map-side) aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest dimension (in rows) that jobs will broadcast. A station list or a
# per-station aggregate is far below it; anything larger is shuffle-joined.
MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                      bound_by: DataFrame | None = None) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows.

    ``bound_by`` may name a frame with at least as many rows as ``df`` (the
    table ``df`` projects or de-duplicates), which is cheaper to count. The
    check reads at most ``max_rows + 1`` rows. Above the bound the frame is
    returned unchanged, so the join falls back to a shuffle join (which
    adaptive execution may still convert once it sees the real sizes).
    """
    return F.broadcast(df) if fits_broadcast(df if bound_by is None else bound_by, max_rows) else df


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def top_k(df: DataFrame, k: int | None, *order: Column) -> DataFrame:
    """The first ``k`` rows in ``order``; all rows, ordered, when ``k`` is None.

    ``orderBy(...).limit(k)`` plans as a TakeOrderedAndProject: each task keeps
    its own k best rows and only those are merged.
    """
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
                rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k inside each ``by`` group (``row_number``, ties broken by ``order``).

    Filtering on ``row_number() <= k`` lets Spark insert a per-partition group
    limit before the window's shuffle.
    """
    window = Window.partitionBy(*by).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(window).cast("int"))
    return ranked.filter(F.col(rank_col) <= k)


def repeated_keys(df: DataFrame, keys: Sequence[str], count_col: str = "copies") -> DataFrame:
    """Keys that occur in more than one row, with their row count (a HAVING query)."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
            .filter(F.col(count_col) > 1))
