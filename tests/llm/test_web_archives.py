"""Web archives: records written and read back, filters, skipped payloads and broken files."""

from __future__ import annotations

import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo, In, StringContains, StringStartsWith
from pyspark.sql.types import StructType

from deskflow.llm.web_archives import WarcReader, parse_records, read_warc, write_warc

LONG = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 20  # made-up page that looks like a record inside
PAGES = [
    (5, "http://a.example/x y\r\nWARC-Type: evil", LONG), (3, "http://b.example/", LONG), (9, None, LONG), (None, "http://c.example/", LONG),
    (1, "u", "short"), (2, "u", "short"), (4, "u", None), (6, "u", ""), (7, "u", "z" * 100), (7, "u", "z" * 100), (8, "u", "y" * 100),
]
SCHEMA = "source_id string, warc_type string, refers_to_source_id string, payload_length string, warc_payload_digest string, warc_target_uri string, warc_record_id string, warc_refers_to string, payload binary"


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_pages_come_back(spark, tmp_path, compression):
    pages = spark.createDataFrame([(*p, "kept") for p in PAGES], "page_id long, url string, html string, digest string").repartition(4)
    write_warc(pages, f"{tmp_path}/warc", compression=compression)
    rows = read_warc(spark, f"file://{tmp_path}/warc", SCHEMA).collect()
    assert len(rows) == len(PAGES)
    kinds = sorted((r.source_id or "", r.warc_type, r.refers_to_source_id or "") for r in rows)
    assert kinds == sorted([("5", "revisit", "3"), ("3", "response", ""), ("9", "revisit", "3"), ("", "revisit", "3"), ("1", "response", ""), ("2", "response", ""),
                            ("4", "response", ""), ("6", "response", ""), ("7", "response", ""), ("7", "revisit", "7"), ("8", "response", "")])
    html = {str(i or ""): (h or "").encode() for i, _, h in PAGES}
    originals = {r.warc_record_id: r for r in rows if r.warc_type == "response"}
    assert len({r.warc_record_id for r in rows}) == len(rows)
    for r in rows:
        page = html[r.source_id or ""]
        assert r.payload == (page if r.warc_type == "response" else b"")
        assert (int(r.payload_length), r.warc_payload_digest) == (len(page), "sha256:" + hashlib.sha256(page).hexdigest())
        assert r.warc_type == "response" or originals[r.warc_refers_to].payload == page
    assert {r.warc_target_uri for r in rows if r.source_id in ("5", "9")} == {"http://a.example/x%20y%20%20WARC-Type:%20evil", None}


def test_filters_reach_the_reader(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    write_warc(pages, f"{tmp_path}/warc")
    found = read_warc(spark, f"{tmp_path}/warc", SCHEMA).where("warc_type = 'revisit' AND source_id IN ('5', '7') AND length(payload) = 0")
    assert sorted(r.source_id for r in found.collect()) == ["5", "7"]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "warc_type" not in plan.split("Filter", 1)[1].split("\n")[0]  # left to the source
    assert read_warc(spark, f"{tmp_path}/warc").where("warc_type = 'response'").select(F.sum(F.length("payload"))).first()[0] == 2 * 5 + 2 * 100 + len(LONG.encode())


class Counting(io.BytesIO):
    """A stream that knows how many bytes were read rather than passed over."""

    taken = 0

    def read(self, n=-1):
        out = super().read(n)
        self.taken += len(out)
        return out


def test_unwanted_payloads_are_not_read():
    record = b"WARC/1.1\r\nWARC-Type: %s\r\nContent-Type: text/plain\r\nContent-Length: 1000\r\n\r\n" + b"x" * 1000 + b"\r\n\r\n"
    stream = Counting(b"".join(record % kind for kind in (b"request", b"resource", b"request")))
    reader = WarcReader("unused", StructType().add("warc_type", "string"))
    left = list(reader.pushFilters([EqualTo(("warc_type",), "resource"), StringContains(("warc_type",), "s"), In(("content_type",), ("text/plain",)), StringStartsWith(("content_type",), "text")]))
    assert [type(f) for f in left] == [StringContains]
    assert [len(p) for _, p in parse_records(stream, reader.wanted, True)] == [1000]
    assert stream.taken == 1000


def test_broken_archives_raise(tmp_path):
    record = b"WARC/1.0\r\nContent-Length: 10\r\n\r\nabc"
    with pytest.raises(ValueError, match="3 of 10"):
        list(parse_records(io.BytesIO(record), lambda _: True, True))
    with pytest.raises(ValueError, match="no WARC record"):
        list(parse_records(io.BytesIO(b"\r\n<html>"), lambda _: True, True))
    with pytest.raises(ValueError, match="header fields are strings"):
        WarcReader("unused", StructType().add("content_length", "long"))


def test_foreign_archive_of_joined_gzip_members(spark, tmp_path):
    parts = [b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
             b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Type: text/plain\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, parts)))
    (tmp_path / "_SUCCESS").write_bytes(b"")
    assert [(r.warc_type, r.payload) for r in read_warc(spark, str(tmp_path)).collect()] == [("warcinfo", b"info"), ("resource", b"hi")]


def test_archive_of_no_pages(spark, tmp_path):
    write_warc(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/warc")
    assert read_warc(spark, f"{tmp_path}/warc").count() == 0
