"""Find credentials in text and tell copied examples from live ones by who owns them.

A credential that appears in the files of many owners is an example from some
manual. One that a single owner has is likely live. The text is scanned once;
what is counted over the corpus are hashes of the candidates.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.frames import free_name, numbered, settled, small_batches
from eventide.operators.relational import bounded_broadcast
from eventide.sources.tables import read_table

# Kinds in the order that breaks ties between spans with one start.
KINDS = ("assign", "access", "hex", "owned")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
OPAQUE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
MAYBE = r"(?i:passw|secret|token|api_?key)|AKIA|[A-Za-z0-9+/_=-]{20}"

SHARED_BY = 3

_SPAN = "struct<kind: string, start: int, stop: int, value: binary>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()),
                                 ("value", pa.binary())]))


def find_spans(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, stop, value) of every candidate, in code points with an exclusive stop.

    ``assign``, ``access`` and ``hex`` are found independently of each other.
    ``owned`` are other long runs that mix capitals, small letters and digits;
    they count as secrets only if a single owner has them.
    """
    spans = [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
    starts = sorted(span[1] for span in spans)
    # The furthest stop of the spans up to each start.
    reach = [0, *accumulate((stop for _, stop in sorted(span[1:3] for span in spans)), max)]
    for m in OPAQUE.finditer(text):
        if reach[bisect_left(starts, m.end())] <= m.start() and all(
                any(test(c) for c in m[0]) for test in (str.isupper, str.islower, str.isdigit)):
            spans.append(("owned", *m.span(), m[0]))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text in the last column by its candidates; only texts that may hold one are searched."""
    for batch in batches:
        texts = batch.column(batch.num_columns - 1)
        maybe = pc.fill_null(pc.match_substring_regex(texts, MAYBE), False)
        found = [[(kind, start, stop, hashlib.sha256(value.encode()).digest()[:16])
                  for kind, start, stop, value in find_spans(texts[i].as_py())] if hit else []
                 for i, hit in enumerate(maybe.to_pylist())]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, _SPAN_TYPE)],
                                         names=[*batch.schema.names[:-1], "spans"])


def span_text(spans: Column) -> Column:
    """``kind:start:stop`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")


def scan_secrets(df: DataFrame, text_col: str = "text", repository: str = "doc_id", owner: str = "source",
                 shared_by: int = SHARED_BY) -> DataFrame:
    """Every row of ``df`` without its text, plus ``spans``, ``repositories`` and ``owners`` per span.

    ``spans`` is an array of (kind, start, stop, value hash, repositories,
    owners, live). The two counts say in how many distinct repositories and
    with how many distinct owners the value occurs in all rows; a null
    counts as one repository or owner of its own. ``live`` is true below
    ``shared_by`` owners. ``owned`` spans with more than one owner are left
    out; all other kinds stay whatever their counts. A null text has no spans.
    A column of ``df`` named ``spans`` is replaced.
    """
    small_batches(df.sparkSession)
    keep = [c for c in df.columns if c.lower() not in (text_col.lower(), "spans")]
    row = free_name(df, "row_number")
    schema = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in keep)
    scanned = df.select(*keep, text_col).mapInArrow(_scan, f"{schema + ', ' if keep else ''}spans array<{_SPAN}>")
    rows = settled(scanned.withColumn(row, F.monotonically_increasing_id()))

    each = rows.select(row, F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
                       F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                       F.explode("spans").alias("span")).select("*", "span.value")
    known = (each.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
             .groupBy("value", "owner").agg(F.count("one").alias("repositories"))
             .groupBy("value").agg(F.sum("repositories").alias("repositories"), F.count("owner").alias("owners")))
    judged = (each.join(known, "value")
              .filter((F.col("span.kind") != "owned") | (F.col("owners") == 1))
              .groupBy(row).agg(F.collect_list(F.struct(
                  "span.start", F.array_position(F.array(*map(F.lit, KINDS)), F.col("span.kind")).alias("rank"),
                  "span.kind", "span.stop", "value", "repositories", "owners",
                  (F.col("owners") < shared_by).alias("live"))).alias("judged")))
    ordered = F.transform(F.array_sort("judged"), lambda s: F.struct(
        s.kind.alias("kind"), s.start.alias("start"), s.stop.alias("stop"), s.value.alias("value"),
        s.repositories.alias("repositories"), s.owners.alias("owners"), s.live.alias("live")))
    return (rows.drop("spans").join(judged.select(row, ordered.alias("spans")), row, "left")
            .withColumn("spans", F.coalesce("spans", F.array().cast(judged.select(ordered.alias("s")).schema["s"].dataType)))
            .drop(row))


def _cut_out(texts: pa.Array, spans: pa.Array, mark: str) -> pa.Array:
    """Each text with ``mark`` in place of its (start, stop) spans, which are in order and may overlap."""
    out = []
    for text, cuts in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        if cuts:
            parts, at = [], 0
            for cut in cuts:
                if cut["start"] >= at:
                    parts += [text[at:cut["start"]], mark]
                at = max(at, cut["stop"])
            text = "".join([*parts, text[at:]])
        out.append(text)
    return pa.array(out, pa.string())


def redact_secrets(df: DataFrame, text_col: str = "text", repository: str = "doc_id", owner: str = "source",
                   mark: str = "[secret]") -> DataFrame:
    """``df`` with ``mark`` in place of every span that looks live; copied examples stay.

    All other columns and the number of rows stay as they are; a null text stays null.
    """
    rows, row = numbered(df)
    scanned = scan_secrets(rows.select(row, *{repository, owner}, text_col), text_col, repository, owner)
    cuts = free_name(rows, "cuts")
    live = F.transform(F.filter("spans", lambda s: s.live), lambda s: F.struct(s.start.alias("start"), s.stop.alias("stop")))
    found = settled(scanned.select(row, live.alias(cuts)).filter(F.size(cuts) > 0))
    cut_out = F.arrow_udf(lambda texts, spans: _cut_out(texts, spans, mark), "string")
    return (rows.join(bounded_broadcast(found), row, "left")
            .withColumn(text_col, cut_out(F.col(text_col), F.col(cuts))).select(*df.columns))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: counts by kind, the spans, a digest of the base spans, and how many look live or copied."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    found = scan_secrets(documents)
    count = lambda test: F.size(F.filter("spans", test)).cast("long")
    return found.select(
        "doc_id",
        count(lambda s: s.kind == "assign").alias("n_assign"),
        count(lambda s: s.kind == "access").alias("n_access"),
        count(lambda s: s.kind == "hex").alias("n_hex"),
        F.sha2(span_text(F.filter("spans", lambda s: s.kind != "owned")).cast("binary"), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
        count(lambda s: s.live).alias("n_live"),
        count(lambda s: ~s.live).alias("n_copied"))
