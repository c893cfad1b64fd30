import gzip
import hashlib
import os

from eventide.llm.warc import read_warc, write_warc
from eventide.session import run_folder


def archive(spark, rows, **options):
    folder = run_folder(spark, "warc-test")
    write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), folder, **options)
    return folder


def test_payloads_come_back_byte_for_byte(spark):
    bodies = ["", None, "é" * 120, "a\r\nb\r\n", "\r\r\n\r\n\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "x" * 1001,
              "ab\r\n" * 700, "\r", "end\r\n\r\n", "é" * 120, "short", "short", "x" * 200 + "\r\n"]
    rows = [(i, f"http://a.org/{i} b\nc" if i else None, body) for i, body in enumerate(bodies)]
    folder = archive(spark, rows, chunk_bytes=100)
    chunks = sorted(read_warc(spark, folder, chunk_bytes=100).collect(), key=lambda r: (r.record_id, r.chunk))
    for i, body in enumerate(bodies):
        own = [r for r in chunks if r.record_id == f"urn:page:{i}"]
        payload = (body or "").encode()
        assert [r.last for r in own] == [False] * (len(own) - 1) + [True]
        assert own[-1].payload_bytes == len(payload)
        assert own[-1].payload_digest == hashlib.sha256(payload).hexdigest()
        if i == 9:
            assert (own[0].record_type, own[0].refers_to, len(own)) == ("revisit", "urn:page:2", 1)
        else:
            assert own[0].record_type == "response" and own[0].refers_to is None
            assert b"".join(bytes(r.data) for r in own) == payload
            assert all(len(r.data) <= 202 for r in own)


def test_files_are_archives(spark):
    folder = archive(spark, [(7, "http://a.org/", "<p>hi</p>")])
    local = folder.removeprefix("file:")
    data = b"".join(gzip.open(os.path.join(local, f)).read() for f in os.listdir(local) if f.endswith(".gz"))
    header, _, rest = data.partition(b"\r\n\r\n")
    length = int(next(line for line in header.split(b"\r\n") if line.startswith(b"Content-Length")).split()[1])
    assert data.startswith(b"WARC/1.1\r\n") and rest[length:] == b"\r\n\r\n" and rest[:length].endswith(b"<p>hi</p>")


def test_repeated_rows_and_no_rows(spark):
    body = "y" * 150
    folder = archive(spark, [(3, "u", body), (3, "u", body), (None, "u", body), (5, "u", body)])
    got = sorted((r.record_id, r.record_type, r.refers_to or "") for r in read_warc(spark, folder).collect())
    assert got == [("urn:page:", "revisit", "urn:page:3"), ("urn:page:3", "response", ""),
                   ("urn:page:3", "response", ""), ("urn:page:5", "revisit", "urn:page:3")]
    assert read_warc(spark, archive(spark, [])).count() == 0
