"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.frames import settled


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) of every node in ``links``; a component is named by its smallest node.

    Each step links nodes to the smallest node known near them, first from
    every node to its larger neighbours, then to its smaller ones, until each
    component is a star. Only links move, never whole neighbourhoods, so a node
    may have any number of neighbours. Links of a node to itself are left out.
    """
    edges = settled(_tidy(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))))
    state = _state(edges)
    while state[0]:
        both = _pairs(edges, ("low", "high"), ("high", "low")).toDF("node", "near")
        # Stored minima let the join split the links of a node that has very many.
        nearest = settled(both.groupBy("node").agg(F.min("near").alias("near")).select(
            "node", F.least("node", "near").alias("least")))
        edges = edges.withColumnRenamed("low", "node").join(nearest, "node").select("high", F.col("least").alias("low"))
        edges = _tidy(edges)
        least = edges.groupBy("high").agg(F.min("low").alias("least"))
        edges = settled(_tidy(_pairs(edges.join(least, "high"), ("high", "least"), ("low", "least")).toDF("high", "low")))
        before, state = state, _state(edges)
        if before == state:
            break
    return _pairs(edges, ("high", "low"), ("low", "low")).toDF("node", "component").distinct()


def _pairs(df: DataFrame, *columns: tuple[str, str]) -> DataFrame:
    """A row for each of the given pairs of columns, for every row of ``df``."""
    return df.select(F.inline(F.array(*(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in columns))))


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.filter("high != low").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
