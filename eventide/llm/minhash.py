"""Near-duplicate texts by DartMinHash signatures of their five-word runs.

Every run of words owns a region as wide as the number of times it occurs in
a text. Hashed darts hit the regions at hashed heights, the same darts
wherever the run occurs. Each coordinate of a signature keeps its lowest dart,
so two texts agree in a coordinate with a probability equal to their weighted
Jaccard similarity. Throwing darts costs little more than reading the text,
however many coordinates there are.

Texts that agree in all coordinates of some band are candidates; only a
comparison of all their word runs makes them duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.frames import numbered, settled, small_batches
from eventide.llm.words import mix, pieces, shingles, split_words
from eventide.operators.relational import bounded_broadcast
from eventide.sources.tables import read_table

SIMILARITY = 0.8
WORDS = 5
# Two texts of similarity 0.8 agree in one of 24 bands of 5 with probability 0.9999.
BANDS, BAND_SIZE = 24, 5
COORDINATES = BANDS * BAND_SIZE
_NONE = np.uint64(2**64 - 1)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def elements(runs: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word runs numbered by occurrence, so that a run that occurs w times owns w regions; sorted by text."""
    order = np.lexsort((runs, text_of))
    runs, text_of = runs[order], text_of[order]
    new = np.append(True, (runs[1:] != runs[:-1]) | (text_of[1:] != text_of[:-1]))[:len(runs)]
    place = np.arange(len(runs))
    occurrence = place - np.maximum.accumulate(np.where(new, place, 0))
    return mix(runs + occurrence.astype(np.uint64) * _GOLDEN), text_of


def signatures(regions: np.ndarray, text_of: np.ndarray, texts: int) -> np.ndarray:
    """The lowest dart of each coordinate for each text; texts without regions have none.

    Darts reach a region one above the other, with exponential gaps. They are
    followed up to a height below which every coordinate is likely hit; where
    one was missed, the text's darts are followed twice as high.
    """
    lowest = np.full(texts * COORDINATES, _NONE)
    weight = np.bincount(text_of, minlength=texts)
    ceiling = COORDINATES * (np.log(COORDINATES) + 2) / np.maximum(weight, 1)
    waiting = weight > 0
    while waiting.any():
        chosen = waiting[text_of]
        region, owner = regions[chosen], text_of[chosen]
        height = np.zeros(len(region))
        while len(region):
            # Each further dart at a region comes from the next step of its own sequence.
            region = region + _GOLDEN
            dart = mix(region)
            height = height - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            low = height < ceiling[owner]
            region, owner, height, dart = region[low], owner[low], height[low], mix(dart[low])
            # The height leads the packed value, so the smallest value is the lowest dart.
            packed = (height.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (dart >> np.uint64(32))
            np.minimum.at(lowest, owner * COORDINATES + (dart & np.uint64(0xFFFFFFFF)).astype(np.int64) % COORDINATES, packed)
        waiting &= (lowest.reshape(texts, COORDINATES) == _NONE).any(1)
        ceiling[waiting] *= 2
    return lowest.reshape(texts, COORDINATES) & np.uint64(0xFFFFFFFF)


def band_hashes(signature: np.ndarray) -> np.ndarray:
    """One hash per band of each signature; equal bands at different places differ."""
    bands = signature.reshape(len(signature), BANDS, BAND_SIZE)
    out = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signature), 1))
    for i in range(BAND_SIZE):
        out = mix(out * _GOLDEN + bands[:, :, i])
    return out


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, two hashes of all words, size, bands, word runs in 32 bits) for (key, text); lists are empty without words."""
    for batch in batches:
        for start, piece in pieces(batch.column(1)):
            words = split_words(piece)
            place = (np.arange(len(words.hashes)) - words.first[words.text_of]).astype(np.uint64)
            whole = []
            for salt in (1, 2):
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
                    mix(words.hashes + (place + np.uint64(salt)) * _GOLDEN * np.uint64(salt)), dtype=np.uint64)])
                whole.append(pa.array((total[words.first[1:]] - total[words.first[:-1]]).view(np.int64)))
            regions, text_of = elements(*shingles(words, WORDS))
            bands = band_hashes(signatures(regions, text_of, len(piece)))
            counts = np.bincount(text_of, minlength=len(piece))
            full = np.append(0, np.cumsum(np.where(counts > 0, BANDS, 0))).astype(np.int32)
            short = (regions >> np.uint64(32)).astype(np.uint32).view(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, len(piece)), *whole, pa.array(counts, pa.int32()),
                 pa.ListArray.from_arrays(full, bands[counts > 0].ravel().view(np.int64)),
                 pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), short)],
                names=["key", "whole", "check", "size", "bands", "runs"])


def _alike(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The (a, b) pairs whose weighted Jaccard similarity, counted over all word runs, is high enough."""
    sides = [texts.select(F.col("node").alias(side), F.col("runs").alias(f"runs_{side}")) for side in ("a", "b")]
    common = F.size(F.array_intersect("runs_a", "runs_b"))
    total = F.size("runs_a") + F.size("runs_b")
    return pairs.join(sides[0], "a").join(sides[1], "b").filter(common >= similarity * (total - common)).select(*pairs.columns)


def _close(x: str, y: str, similarity: float) -> Column:
    """Whether two texts are near enough in size to be similar at all."""
    return F.least(x, y) >= similarity * F.greatest(x, y)


def _across_groups(placed: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """(a, b) pairs of texts in different groups that may still be similar; none that are similar are missed.

    Only word runs that several groups know can be common to such texts. Each
    text lists these from the rarest on. The first run that two texts share
    must leave both enough others for the overlap they need, so a text is
    searched by its first few only. Neither a passage that many texts quote nor
    many altered copies of one text make pairs of all of them.
    """
    each = placed.join(texts, "node").select("node", "component", "size", F.explode("runs").alias("run"))
    known = each.groupBy("run").agg(F.count("*").alias("n"), F.min("component").alias("low"),
                                    F.max("component").alias("high")).filter("low != high")
    rare = settled(each.join(known.select("run", "n"), "run").groupBy("node", "component", "size")
                   .agg(F.array_sort(F.collect_list(F.struct("n", "run"))).alias("runs"))
                   .select("node", "component", "size", F.size("runs").alias("common"), F.posexplode("runs").alias("place", "at"))
                   .select("node", "component", "size", "at.run", (F.col("common") - F.col("place")).alias("common"))
                   .filter(F.col("common") >= similarity * F.col("size") - 1e-9))
    left, right = (rare.select("run", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "size", "component", "common")))
                   for side in ("a", "b"))
    needed = similarity / (1 + similarity) * (F.col("size_a") + F.col("size_b")) - 1e-9
    return left.join(right, "run").filter(
        (F.col("component_a") < F.col("component_b")) & (F.least("common_a", "common_b") >= needed)).select(
        F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, key_col: str = "doc_id", text_col: str = "text",
                    similarity: float = SIMILARITY) -> DataFrame:
    """(key, group_id) for every row of ``docs``.

    ``group_id`` is the smallest key among the texts reachable by links of at
    least ``similarity``. Texts that differ only in case, punctuation or white
    space are copies. A null text, or one without words, is a group of its own
    under its own key; null keys come back as they are. Other columns of
    ``docs`` are not read.
    """
    small_batches(docs.sparkSession)
    kind = docs.schema[key_col].dataType.simpleString()
    rows = settled(docs.select(key_col, text_col).mapInArrow(
        _describe, f"key {kind}, whole long, check long, size int, bands array<long>, runs array<int>")
        .withColumn("row", F.monotonically_increasing_id()))

    # Copies are one text from here on, known by the smallest of their row numbers.
    content = ["whole", "check", "size"]
    copies = settled(rows.filter("size > 0").groupBy(*content).agg(
        F.min("row").alias("node"), F.min("key").alias("key"), F.first("bands").alias("bands")))
    bands = copies.select("node", "size", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    # A text that shares its bands with the most others is the likeliest source of copies, so it stands for its bands.
    nodes = settled(bands.join(shared, "band").groupBy("node", "size").agg(
        F.sum("n").alias("weight"), F.collect_list("band").alias("bands")))
    members = nodes.select("node", "size", "weight", F.explode("bands").alias("band"))
    centre = members.groupBy("band").agg(
        F.max_by(F.struct("node", "size", "weight"), F.struct("weight", -F.col("node"))).alias("first"))

    # First every text of a band is compared with this one.
    texts = settled(rows.select(F.col("row").alias("node"), "runs").join(bounded_broadcast(nodes.select("node")), "node"))
    pairs = members.join(centre, "band").filter(
        (F.col("node") != F.col("first.node")) & _close("size", "first.size", similarity)).select(
        F.col("first.node").alias("a"), F.col("node").alias("b"), "first.weight").distinct()
    links = settled(_alike(pairs, texts, similarity))

    # Texts that are linked to the same one need no more comparing. Others that share a band are compared across such groups.
    linked = links.groupBy(F.col("b").alias("node")).agg(F.max_by("a", F.struct("weight", -F.col("a"))).alias("component"))
    placed = nodes.join(linked, "node", "left").select(
        "node", "size", F.coalesce("component", "node").alias("component"), F.explode("bands").alias("band"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high")
    placed = settled(placed.join(mixed.select("band"), "band", "left_semi").select("node", "size", "component").distinct())
    more = _alike(_across_groups(placed, texts, similarity), texts, similarity)
    groups = settled(connected_components(links.select("a", "b").unionAll(more)))

    named = copies.join(groups, "node", "left").select(*content, "key", F.coalesce("component", "node").alias("component"))
    smallest = settled(named.groupBy("component").agg(F.min("key").alias("group_id")))
    found = settled(named.join(smallest, "component").select(*content, "group_id"))
    return rows.select("key", *content).join(found, content, "left").select(
        F.col("key").alias(key_col), F.coalesce("group_id", "key").alias("group_id"))


def drop_near_duplicates(docs: DataFrame, text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each group of near duplicates; its columns stay as they are."""
    rows, row = numbered(docs)
    copies = near_duplicates(rows, row, text_col, similarity).filter(F.col(row) != F.col("group_id")).select(row)
    return rows.join(bounded_broadcast(settled(copies)), row, "left_anti").drop(row)


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of each document, and whether it is the one to keep."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("group_id")))
