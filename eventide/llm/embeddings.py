"""Near-duplicate embeddings found with an inverted multi-index.

Each half of a vector has its own codebook, and the product of the two is a
grid of cells. A vector is stored in the cell of its nearest codes. Its
neighbours lie in that cell or close by, so a search visits cells in order of
distance, going through both halves' sorted codes together, until those left
are too far to hold more than a small share of the neighbours. How far that is
depends on the directions in which the vectors vary, and is tried on a sample.
Whatever is found that way is compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.frames import settled, small_batches
from eventide.sources.tables import read_table

COSINE = 0.95
# Codebooks are fitted on about this many vectors, and sized for so many vectors a cell.
FIT_ROWS = 16_000
ROWS_PER_CELL = 128
MOST_CODES = 1024
# Cells are visited at least up to this many standard deviations of a neighbour's
# shift towards them, as if neighbours differed equally in all dimensions.
DEVIATIONS = 2.5
# Most vectors vary in fewer directions, so the reach is widened until this share
# of neighbours is found even at the very threshold, tried on so many vectors.
RECALL = 0.98
PROBES = 2000
# Links within the sample count for the reach once there are so many of them.
LEAST_LINKS = 50
# At most about this many stored vectors meet as many searching ones in one task.
TILE_ROWS = 2000


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unit vectors, one row for each list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    # Dividing by the largest component first keeps squares of extreme values finite.
    rows = rows / np.abs(rows).max(1, initial=1e-300, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _codes(rows: np.ndarray, size: int) -> np.ndarray:
    """A codebook by k-means, started from rows spread over the input."""
    codes = rows[np.linspace(0, len(rows) - 1, size).astype(int)].copy()
    for _ in range(10):
        nearest = (np.square(codes).sum(1) - 2 * rows @ codes.T).argmin(1)
        counts = np.bincount(nearest, minlength=size)
        order = np.argsort(nearest, kind="stable")
        used = np.flatnonzero(counts)
        codes[used] = np.add.reduceat(rows[order], (np.cumsum(counts) - counts)[used]) / counts[used, None]
    return codes


def _at_threshold(rows: np.ndarray, others: np.ndarray, cosine: float) -> np.ndarray:
    """Each of ``rows`` turned towards or away from one of ``others`` until the cosine is the given one.

    They differ from ``rows`` in those directions in which the vectors differ from each other.
    """
    across = others - (others * rows).sum(1, keepdims=True) * rows
    across /= np.maximum(np.linalg.norm(across, axis=1, keepdims=True), 1e-12)
    across[::2] *= -1
    return cosine * rows + math.sqrt(max(1 - cosine**2, 0)) * across


def _furthest_links(probes: np.ndarray, rows: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """The furthest linked one of ``rows`` for each of ``probes``, its first rows, that has links."""
    furthest = []
    for start in range(0, len(probes), 200):
        near = probes[start:start + 200] @ rows.T
        near[near < cosine] = np.inf
        near[np.arange(len(near)), np.arange(start, start + len(near))] = np.inf
        furthest.append(np.where(np.isfinite(near.min(1)), near.argmin(1), -1))
    furthest = np.concatenate(furthest)
    return np.flatnonzero(furthest >= 0), furthest[furthest >= 0]


@dataclass
class MultiIndex:
    """Codebooks for the two halves of vectors of one length."""

    length: int
    codebooks: tuple[np.ndarray, np.ndarray]
    reach: float = 0.0

    @classmethod
    def fit(cls, rows: np.ndarray, size: int, cosine: float) -> MultiIndex:
        """Codebooks of ``size`` codes, and the reach that finds neighbours of at least ``cosine``, from unit vectors in random order."""
        half = (rows.shape[1] + 1) // 2
        index = cls(rows.shape[1], (_codes(rows[:, :half], size), _codes(rows[:, half:], size)))
        probes = rows[:PROBES]
        needed = [np.quantile(index._needed(probes, _at_threshold(probes, np.roll(rows, len(rows) // 2, 0)[:PROBES], cosine)), RECALL)]
        linked, furthest = _furthest_links(probes, rows, cosine)
        if len(linked) >= LEAST_LINKS:
            needed.append(np.quantile(index._needed(rows[linked], rows[furthest]), RECALL))
        index.reach = max(DEVIATIONS**2 * max(2 - 2 * cosine, 0) / index.length, *needed) + 1e-12
        return index

    def _needed(self, rows: np.ndarray, near: np.ndarray) -> np.ndarray:
        """The reach with which a search for each of ``rows`` visits the cell of its neighbour in ``near``."""
        (_, first), (_, second) = self._margins(rows)
        a, b = np.divmod(self.home(near), len(self.codebooks[1]))
        at = np.arange(len(rows))
        return first[at, a] + second[at, b]

    def _margins(self, rows: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per half, the nearest code and the squared distance to the region of every code."""
        half, out = self.codebooks[0].shape[1], []
        for part, codes in zip((rows[:, :half], rows[:, half:]), self.codebooks, strict=True):
            distance = np.square(codes).sum(1) - 2 * part @ codes.T
            nearest = distance.argmin(1)
            apart = np.sqrt(np.maximum(np.square(codes).sum(1)[:, None] + np.square(codes).sum(1) - 2 * codes @ codes.T, 0))
            ahead = distance - distance[np.arange(len(part)), nearest][:, None]
            out.append((nearest, np.square(ahead / np.maximum(2 * apart[nearest], 1e-12))))
        return out

    def home(self, rows: np.ndarray) -> np.ndarray:
        (a, _), (b, _) = self._margins(rows)
        return a * len(self.codebooks[1]) + b

    def visits(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, cell) of every visit. Each code of one half goes with the nearest codes of the other that are in reach."""
        reach = self.reach
        (_, first), (_, second) = self._margins(rows)
        row, a = np.nonzero(first <= reach)
        order = np.argsort(second, axis=1)
        ranked = np.take_along_axis(second, order, 1)
        rank = np.zeros(len(row), int)
        rows_out, cells = [], []
        while len(row):
            near = first[row, a] + ranked[row, rank] <= reach
            row, a, rank = row[near], a[near], rank[near]
            rows_out.append(row)
            cells.append(a * len(self.codebooks[1]) + order[row, rank])
            more = rank + 1 < ranked.shape[1]
            row, a, rank = row[more], a[more], rank[more] + 1
        return np.concatenate([*rows_out, np.zeros(0, int)]), np.concatenate([*cells, np.zeros(0, int)])


def _link_tile(searching: pa.Table, stored: pa.Table, cosine: float) -> pa.Table:
    """Links between two blocks: their number for each searching vector, and enough of them to connect all."""
    ids, others = searching["node"].to_numpy(), stored["node"].to_numpy()
    if not len(ids) or not len(others):
        return pa.table({"node": pa.array([], pa.int64()), "near": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
    left, right = np.nonzero(_matrix(searching["vector"]) @ _matrix(stored["vector"]).T >= cosine)
    other = ids[left] != others[right]
    left, right = left[other], right[other]
    links = np.bincount(left, stored["copies"].to_numpy()[right], minlength=len(ids)).astype(np.int64)
    # The smallest node that each one reaches within the two blocks: a star has fewer links than all pairs.
    here, there = ids.copy(), others.copy()
    while True:
        before = here.copy(), there.copy()
        np.minimum.at(there, right, here[left])
        np.minimum.at(here, left, there[right])
        if (here == before[0]).all() and (there == before[1]).all():
            break
    linked = np.unique(right)
    return pa.table({"node": np.concatenate([ids, others[linked]]), "near": np.concatenate([here, there[linked]]),
                     "links": np.concatenate([links, np.zeros(len(linked), np.int64)])})


def near_duplicate_vectors(df: DataFrame, key_col: str = "vec_id", vector_col: str = "embedding",
                           cosine: float = COSINE) -> DataFrame:
    """(key, n_links, component_id, kept) for every row of ``df``.

    ``n_links`` counts the other rows whose vectors have a cosine of at least
    ``cosine``, in double precision. ``component_id`` is the smallest key
    reachable by links, and ``kept`` marks the row that has it. Vectors that are
    null, empty or zero, or hold null or non-finite components, link with
    nothing, and neither do rows with a null key or vectors of different lengths. Rows that repeat a key
    count as rows of their own.
    """
    spark = small_batches(df.sparkSession)
    vector = F.col(vector_col).cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False)) & F.col(key_col).isNotNull()
    keyed = df.select(F.col(key_col).alias("key"), F.when(usable, F.col(vector_col)).alias("vector")).withColumns(
        {f"hash{i}": F.when(F.col("vector").isNotNull(), F.xxhash64(F.lit(i), "vector")) for i in (1, 2)})
    # Different vectors may have one key, so each has a number of its own.
    nodes = settled(keyed.filter("vector is not null").groupBy("hash1", "hash2").agg(
        F.min("key").alias("key"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
        .withColumn("node", F.monotonically_increasing_id()))

    sizes = nodes.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return keyed.select(F.col("key").alias(key_col), F.lit(0).cast("long").alias("n_links"),
                            F.col("key").alias("component_id"), F.lit(True).alias("kept"))
    some = nodes.filter((F.size("vector") == sizes["size"])
                        & (F.pmod("hash1", F.lit(1_000_000)) < 1_000_000 * min(1.0, FIT_ROWS / sizes["count"])))
    sample = _matrix((some if sizes["count"] > FIT_ROWS else nodes.filter(F.size("vector") == sizes["size"]))
                     .orderBy("hash1").select("vector").toArrow()["vector"])
    codes = max(1, min(MOST_CODES, len(sample), round(math.sqrt(sizes["count"] / ROWS_PER_CELL))))
    index = spark.sparkContext.broadcast(MultiIndex.fit(sample, codes, cosine))

    def place(batches: Iterator[pa.RecordBatch], visit: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            # Vectors of another length share one cell for each length.
            for length in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == length))
                at, cells = np.arange(rows.num_rows), np.full(rows.num_rows, -int(length))
                if length == index.value.length:
                    unit = _matrix(rows.column("vector"))
                    at, cells = index.value.visits(unit) if visit else (at, index.value.home(unit))
                for start in range(0, len(at), 10_000):
                    part = rows.take(pa.array(at[start:start + 10_000]))
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cells[start:start + 10_000], pa.int64())],
                                                     names=[*part.schema.names, "cell"])

    plain = nodes.select("node", "copies", "vector")
    schema = f"node long, copies long, vector {plain.schema['vector'].dataType.simpleString()}, cell long"
    stored = plain.mapInArrow(lambda batches: place(batches, False), schema)
    searching = plain.mapInArrow(lambda batches: place(batches, True), schema)
    # Full cells are cut into tiles: each block of searching vectors meets each block of stored ones.
    tiles = lambda rows, name: rows.groupBy("cell").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias(name))
    grid = settled(tiles(stored, "stored_blocks").join(tiles(searching, "searching_blocks"), "cell"))
    block = lambda name: F.pmod(F.xxhash64("node", "cell"), F.col(name)).cast("int")
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    stored = stored.join(grid, "cell").withColumn("s", block("stored_blocks")).withColumn("q", every("searching_blocks"))
    searching = searching.join(grid, "cell").withColumn("q", block("searching_blocks")).withColumn("s", every("stored_blocks"))
    keys = ["cell", "s", "q"]
    found = settled(searching.select(*keys, "node", "vector").groupBy(*keys)
                    .cogroup(stored.select(*keys, "node", "copies", "vector").groupBy(*keys))
                    .applyInArrow(lambda a, b: _link_tile(a, b, cosine), "node long, near long, links long"))

    components = connected_components(found.select("node", "near"), "node", "near")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = settled(nodes.select("hash1", "hash2", "key", "node", "copies").join(links, "node", "left")
                    .join(components, "node", "left")
                    .select("hash1", "hash2", "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                            F.coalesce("component", "node").alias("component")))
    known = known.join(known.groupBy("component").agg(F.min("key").alias("component_id")), "component").drop("key", "component")
    return keyed.drop("vector").join(known, ["hash1", "hash2"], "left").select(
        F.col("key").alias(key_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "key").alias("component_id")).withColumn(
        "kept", F.col(key_col).eqNullSafe(F.col("component_id")))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate component of every stored embedding, whatever its label."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
