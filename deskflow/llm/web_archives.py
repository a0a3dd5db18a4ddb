"""Web archives in WARC format: written by Spark, read through a data source named ``warc``.

Writing uses Spark's own text writer, so archives can go to any store that Spark reaches and a lost
executor leaves no half-written file. A page whose payload was archived before becomes a revisit
record, which names the first one and holds no payload.

Reading takes one partition for some files. Each record's header comes first; the payload is only
read if the query selects it and the record passes the filters on its header fields. Otherwise the
reader moves on to the next record. The executors reach the archives through ``pyarrow.fs``.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, StringStartsWith,
)
from pyspark.sql.types import BinaryType, StringType, StructType

from deskflow.llm.rows import ROW_KEY, read, with_row_key
from deskflow.sources.sinks import new_work_folder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEADER_COLUMNS = ("warc_type", "warc_record_id", "warc_date", "warc_target_uri", "warc_payload_digest", "warc_refers_to", "content_type", "content_length")
PARTITION_BYTES, BATCH_BYTES, BATCH_RECORDS = 128 << 20, 16 << 20, 4096


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    local = re.match(r"file:/+(.*)", path)
    return (fs.LocalFileSystem(), "/" + local[1]) if local else fs.FileSystem.from_uri(path)


def parse_records(stream: io.BufferedIOBase, wanted: Callable[[dict], bool], with_payload: bool) -> Iterator[tuple[dict, bytes | None]]:
    """Header fields (names in lower case) and payload of the wanted records of a stream.

    The payload of an HTTP message is what follows the message's own header. A record that the
    stream doesn't hold to its end raises an error.
    """
    while line := stream.readline():
        if not line.strip():
            continue  # records end with empty lines
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record where one should start: {line[:40]!r}")
        fields: dict[str, str] = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields.setdefault(name.strip().lower(), value.strip())
        length = int(fields["content-length"])
        if not (with_payload and wanted(fields)):
            stream.seek(length, io.SEEK_CUR)
            if wanted(fields):
                yield fields, None
            continue
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"record {fields.get('warc-record-id')} ends after {len(block)} of {length} bytes")
        if fields.get("content-type", "").startswith("application/http"):
            block = block.partition(b"\r\n\r\n")[2]
        yield fields, block


class Files(InputPartition):
    """Archive files that one task reads."""


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.schema, self.filters = path, schema, []
        for f in schema:
            if not isinstance(f.dataType, BinaryType if f.name == "payload" else StringType):
                raise ValueError(f"column {f.name}: header fields are strings, payload is binary")

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over the filters on header fields; Spark keeps the others."""
        for f in filters:
            if isinstance(f, (EqualTo, In, IsNotNull, StringStartsWith)) and f.attribute != ("payload",):
                self.filters.append(f)
            else:
                yield f

    def wanted(self, fields: dict[str, str]) -> bool:
        for f in self.filters:
            value = fields.get(f.attribute[0].replace("_", "-").lower())
            if value is None:
                return False
            if isinstance(f, EqualTo) and value != f.value or isinstance(f, In) and value not in f.value:
                return False
            if isinstance(f, StringStartsWith) and not value.startswith(f.value):
                return False
        return True

    def partitions(self) -> Sequence[Files]:
        store, root = _opened(self.path)
        found = store.get_file_info(root)
        files = [found] if found.is_file else store.get_file_info(fs.FileSelector(root, recursive=True))
        groups: list[list[str]] = []
        room = 0
        for f in sorted(files, key=lambda f: f.path):
            if f.is_file and f.size and f.base_name[0] not in "_.":
                if f.size > room:
                    groups.append([])
                    room = PARTITION_BYTES
                groups[-1].append(f.path)
                room -= f.size
        return [Files(g) for g in groups]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        names = [f.name for f in self.schema]
        keys = [n.replace("_", "-").lower() for n in names]
        kinds = [pa.binary() if n == "payload" else pa.string() for n in names]
        rows, size = [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        store = _opened(self.path)[0]
        for path in partition.value if partition else []:
            with store.open_input_file(path) as file:
                stream = gzip.open(file) if path.endswith(".gz") else io.BufferedReader(file, 1 << 20)
                for fields, payload in parse_records(stream, self.wanted, "payload" in names):
                    rows.append([payload if k == "payload" else fields.get(k) for k in keys] or [None])
                    size += len(payload or b"")
                    if size > BATCH_BYTES or len(rows) == BATCH_RECORDS:
                        yield batch()
                        rows, size = [], 0
        if rows:
            yield batch()


class WarcSource(DataSource):
    """Files in WARC format, plain or gzip. Each column but ``payload`` is the header field of its
    name, with ``-`` for ``_``; null where a record has no such field. Any field can be asked for by
    giving a schema."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{c} string" for c in HEADER_COLUMNS) + ", payload binary"

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)


def read_warc(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The records of the archives under ``path``. Registers the data source with the session and
    allows it to take over filters."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    reader = spark.read.format("warc")
    return (reader.schema(schema) if schema else reader).load(path)


def _record_id(key: F.Column) -> F.Column:
    """A URN that identifies a row by its place in storage."""
    digits = F.md5(F.concat_ws(" ", *[key[k].cast("string") for k in ROW_KEY]))
    return F.regexp_replace(digits, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-8$3-a$4-$5>")


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
               least_revisit_bytes: int = 100, written_at: datetime | None = None, compression: str = "gzip") -> None:
    """Write one record for each row of ``pages`` to archives in the new folder ``path``.

    Of rows with equal payloads of at least ``least_revisit_bytes``, the one with the smallest
    ``id_col`` is a response and the others revisit it; null ids come last and equal ids are told
    apart by their place in storage. Null payloads are empty; a null URL leaves out its field. White
    space and control characters in a URL become ``%20``. Beside the standard fields, records have
    ``Source-ID`` (the row's id), ``Payload-Length`` and, if they revisit, ``Refers-To-Source-ID``.
    Other columns are ignored.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = with_row_key(pages)
    row = F.struct(F.col(id_col).isNull().alias("unknown"), F.col(id_col).alias("id"), *ROW_KEY)
    rows = rows.select(row.alias("row"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload")})
    shared = rows.where(F.col("size") >= least_revisit_bytes).groupBy("digest").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    rows = rows.join(shared.where("n > 1").drop("n"), "digest", "left")

    revisit = F.coalesce(F.col("first") != F.col("row"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit("\r\n\r\n"))
    body = F.when(~revisit, F.col("payload").cast("string")).otherwise("")
    at = (written_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("row")),
        "WARC-Date": F.lit(at),
        "WARC-Target-URI": F.regexp_replace("url", r"[\s\p{Cntrl}]", "%20"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(revisit, _record_id(F.col("first"))),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": (F.octet_length(http) + F.octet_length(body)).cast("string"),
        "Payload-Length": F.col("size").cast("string"),
        "Source-ID": F.col("row.id").cast("string"),
        "Refers-To-Source-ID": F.when(revisit, F.col("first.id").cast("string")),
    }
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()])
    # Two line ends close a record; the writer adds the last character.
    record = F.concat(header, F.lit("\r\n\r\n"), http, body, F.lit("\r\n\r"))
    rows.select(record.alias("value")).write.options(lineSep="\n", compression=compression).text(path)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and read them back: size and checksum of each page's payload and the page
    that holds it, if it is another one. Payloads are read from responses only."""
    folder = new_work_folder(spark)
    write_warc(read(spark, tables_dir, "pages"), folder)
    page = F.col("source_id").cast("long").alias("page_id")
    responses = read_warc(spark, folder, "source_id string, warc_type string, payload binary").where("warc_type = 'response'").select(
        page, F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"),
        F.col("warc_type").alias("record_type"), F.lit(None).cast("long").alias("refers_to"))
    revisits = read_warc(spark, folder, "source_id string, warc_type string, payload_length string, warc_payload_digest string, refers_to_source_id string")
    return responses.unionAll(revisits.where("warc_type = 'revisit'").select(
        page, F.col("payload_length").cast("long"), F.substring_index("warc_payload_digest", ":", -1), "warc_type", F.col("refers_to_source_id").cast("long")))
