"""Write and read web archives (WARC 1.1) as tables of chunks.

A record is handled as rows of (record identifier, chunk number), so no task
holds a large payload whole in a buffer of its own. In a file, each further
chunk is a continuation record. A reader takes the chunks in order and carries
the byte count and digest so far, so the last chunk has those of the payload.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.frames import settled, small_batches
from eventide.operators.relational import bounded_broadcast
from eventide.session import run_folder
from eventide.sources.tables import read_table

CHUNK_BYTES = 1 << 20
# Shorter payloads are stored each time: a reference would take as much room.
LEAST_SHARED_BYTES = 100
BREAK = "\r\n"
ID_PREFIX = "urn:page:"

_CHUNKS = pa.schema([("record_id", pa.string()), ("chunk", pa.int32()), ("record_type", pa.string()),
                     ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("last", pa.bool_()), ("data", pa.binary())])
_CHUNK_COLUMNS = ("record_id string, chunk int, record_type string, refers_to string, payload_bytes long, "
                  "payload_digest string, last boolean, data binary")


def _lines(*lines: Column | str) -> Column:
    """Header lines joined; null ones are left out."""
    return F.concat_ws(BREAK, *(F.lit(line) if isinstance(line, str) else line for line in lines))


def _uri(key: Column) -> Column:
    return F.concat(F.lit(f"<{ID_PREFIX}"), F.coalesce(key.cast("string"), F.lit("")), F.lit(">"))


def write_warc(pages: DataFrame, folder: str, key_col: str = "page_id", url_col: str = "url",
               body_col: str = "html", chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write one record per row of ``pages`` to gzipped archives in the new ``folder``.

    The payload is the body in UTF-8, empty for null. Among equal payloads of
    at least ``LEAST_SHARED_BYTES`` the smallest key gives the response; the
    others become revisits of it, without the payload. Rows that repeat the
    smallest key are responses too. White space in an address is written as
    ``%20``, and a null address is left out.
    """
    payload = F.encode(F.coalesce(F.col(body_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(key_col).alias("key"), F.regexp_replace(url_col, r"[\x00-\x20\x7f]", "%20").alias("url"),
                        payload.alias("payload")).withColumns(
        {"size": F.length("payload"), "digest": F.sha2("payload", 256)})
    shared = settled(rows.filter(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest").agg(
        F.min("key").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    rows = rows.join(bounded_broadcast(shared), "digest", "left").withColumn(
        "revisit", F.coalesce(F.col("key") != F.col("first"), F.col("key").isNull() & F.col("first").isNotNull()))

    last = F.when(F.col("revisit"), 0).otherwise(F.greatest(F.ceil((F.col("size") - 1) / chunk_bytes) - 1, F.lit(0)))
    chunks = rows.withColumn("last", last.cast("int")).withColumn("chunk", F.explode(F.sequence(F.lit(0), "last")))
    first, split = F.col("chunk") == 0, F.col("last") > 0
    # The last chunk also takes a remaining byte, which keeps the number of chunks simple.
    length = F.when(F.col("chunk") == F.col("last"), F.col("size")).otherwise(F.lit(chunk_bytes))
    data = F.when(F.col("revisit"), F.lit(b"")).otherwise(
        F.substring("payload", F.col("chunk") * chunk_bytes + 1, length))
    http = F.when(first, F.concat(_lines(
        "HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8",
        F.concat(F.lit("Content-Length: "), F.col("size"))), F.lit(BREAK * 2))).otherwise("")
    block = F.concat(http.cast("binary"), data)
    named = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    part_id = F.concat(F.lit(f"<{ID_PREFIX}"), F.coalesce(F.col("key").cast("string"), F.lit("")), F.lit("#"),
                       F.col("chunk"), F.lit(">"))
    header = _lines(
        "WARC/1.1",
        named("WARC-Type", F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")),
        named("WARC-Record-ID", F.when(first, _uri(F.col("key"))).otherwise(part_id)),
        named("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        named("WARC-Target-URI", F.col("url")),
        F.when(first, named("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest"))),
        F.when(F.col("revisit"), "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.when(F.col("revisit"), named("WARC-Refers-To", _uri(F.col("first")))),
        F.when(split, named("WARC-Segment-Number", F.col("chunk") + 1)),
        F.when(~first, named("WARC-Segment-Origin-ID", _uri(F.col("key")))),
        F.when(split & (F.col("chunk") == F.col("last")), named("WARC-Segment-Total-Length", F.col("size"))),
        F.when(first, "Content-Type: application/http; msgtype=response"),
        named("Content-Length", F.length("block")))
    record = F.concat(header.cast("binary"), F.lit(BREAK * 2).cast("binary"), F.col("block"), F.lit(BREAK).cast("binary"))
    chunks.withColumn("block", block).select(record.cast("string").alias("value")).write.option(
        "lineSep", BREAK).option("compression", "gzip").text(folder)


def _header(lines: Iterator[bytes]) -> dict[str, str]:
    fields = {}
    for line in lines:
        if not line:
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _chunks(lines: Iterator[bytes], chunk_bytes: int, keep_data: bool) -> Iterator[tuple]:
    """Chunk rows of the records in ``lines``, which are what stands between line breaks."""
    record_id, kind, refers_to, digest, size, chunk = "", "", None, hashlib.sha256(), 0, 0
    for line in lines:
        if not line.startswith(b"WARC/"):
            continue
        fields = _header(lines)
        left = int(fields.get("content-length", 0))
        if fields.get("warc-type") != "continuation":
            record_id, kind = fields.get("warc-record-id", "").strip("<>"), fields.get("warc-type", "")
            refers_to, digest, size, chunk = fields.get("warc-refers-to"), hashlib.sha256(), 0, 0
            if fields.get("content-type", "").startswith("application/http"):
                http = []
                for part in lines:
                    left -= len(part) + 2
                    http.append(part)
                    if not part or left <= 0:
                        break
                if kind == "revisit":
                    stated = _header(iter(http[1:]))
                    yield (record_id, 0, kind, refers_to and refers_to.strip("<>"), int(stated.get("content-length", 0)),
                           fields.get("warc-payload-digest", "").removeprefix("sha256:"), True, b"" if keep_data else None)
                    continue
        parts, held = [], 0
        whole = "warc-segment-number" not in fields or "warc-segment-total-length" in fields
        while True:
            part = b""
            if left > 0:
                line = next(lines, None)
                if line is None:
                    raise ValueError(f"the archive ends within record {record_id}")
                part = line[:left] if len(line) >= left else line + b"\r\n"
                left -= len(part)
            digest.update(part)
            size, held = size + len(part), held + len(part)
            if keep_data:
                parts.append(part)
            if left <= 0 or held >= chunk_bytes:
                yield (record_id, chunk, kind, None, size, digest.hexdigest(), whole and left <= 0,
                       b"".join(parts) if keep_data else None)
                parts, held, chunk = [], 0, chunk + 1
            if left <= 0:
                break


def read_warc(spark: SparkSession, folder: str, keep_data: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The records of the gzipped archives in ``folder``, one row per chunk of payload.

    ``payload_bytes`` and ``payload_digest`` (SHA-256) cover the payload up to
    and including the chunk; where ``last`` is true, the whole payload.
    Revisits have one row with the figures of the payload they refer to. With
    ``keep_data`` off, ``data`` is null. The chunks of a record must follow
    one another in a file. A file is read by one task, since gzip can't be split.
    """
    small_batches(spark)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(column, field.type) for column, field in zip(zip(*rows), _CHUNKS)]
        return pa.RecordBatch.from_arrays(columns, schema=_CHUNKS)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for line in batch.column(0).to_pylist())
        rows, held = [], 0
        for row in _chunks(lines, chunk_bytes, keep_data):
            rows.append(row)
            held += len(row[-1] or b"")
            if len(rows) >= 1000 or held >= 8 * chunk_bytes:
                yield batch_of(rows)
                rows, held = [], 0
        if rows:
            yield batch_of(rows)

    text = spark.read.schema("value string").option("lineSep", BREAK).text(folder)
    return text.select(F.col("value").cast("binary")).mapInArrow(read, _CHUNK_COLUMNS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every crawled page, read the archives back and list what each record holds."""
    folder = run_folder(spark, "warc")
    write_warc(read_table(spark, tables_dir, "pages"), folder)
    key = lambda name: F.substring(name, len(ID_PREFIX) + 1, 40).try_cast("long")
    return read_warc(spark, folder, keep_data=False).filter("last").select(
        key("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        key("refers_to").alias("refers_to"))
