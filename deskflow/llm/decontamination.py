"""Benchmark decontamination by winnowing.

Every window of ten words has a fingerprint: the least hash among its runs of five words. Equal
windows have equal fingerprints, so a shared span of ten words or more is never missed. The
benchmark's fingerprints mark a bitmap of fixed size; document windows whose fingerprint isn't
marked are passed over where they are read. What is left is joined with the benchmark's windows
on the window's full text, so hash collisions can't produce a hit, and the windows that match
are laid together to the spans they cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from deskflow.llm.rows import pieces, read
from deskflow.llm.words import WORD, Words
from deskflow.sources.sinks import checkpoint

WINDOW, GRAM = 10, 5
BITMAP_BITS = 24
_MATCHES = ArrayType(StructType([StructField("start", IntegerType()), StructField("window", StringType())]))


def _item_windows(window: int):
    """Column of an item's windows: all runs of ``window`` words, or all of its words if fewer."""

    @F.arrow_udf("array<string>")
    def windows(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            words = [w.decode("utf-8", "replace") for w in WORD.findall((text.as_py() or "").encode().lower())]
            out.append([" ".join(words[i:i + window]) for i in range(max(1, len(words) - window + 1))] if words else [])
        return pa.array(out, pa.list_(pa.string()))

    return windows


def _fingerprints(gram: int):
    """Column of a window's fingerprint, as a signed long."""

    @F.arrow_udf("bigint")
    def fingerprint(windows: pa.Array) -> pa.Array:
        words = Words.of(windows)
        sizes = np.diff(words.first)
        out = np.zeros(len(windows), np.uint64)
        for size in np.unique(sizes[sizes > 0]):
            starts, least = words.window_minima(int(size), min(gram, int(size)))
            of_size = np.flatnonzero(sizes == size)
            out[of_size] = least[np.searchsorted(starts, words.first[of_size])]
        return pa.array(out.view(np.int64))

    return fingerprint


def _bitmap(windows: DataFrame) -> bytes:
    """Bitmap with a mark at each fingerprint's highest bits. Two megabytes reach the driver at
    most, however large the benchmark is."""
    place = windows.select(F.shiftrightunsigned("fingerprint", 64 - BITMAP_BITS).alias("place"))
    rows = place.groupBy(F.shiftright("place", 3).alias("byte")).agg(F.expr("bit_or(shiftleft(1, CAST(place & 7 AS INT)))").alias("marks")).toArrow()
    out = np.zeros(1 << BITMAP_BITS - 3, np.uint8)
    out[rows["byte"].to_numpy()] = rows["marks"].to_numpy()
    return out.tobytes()


def _candidates(documents: DataFrame, text_col: str, bitmap: bytes, sizes: list[int], gram: int) -> DataFrame:
    """Each row's number of words and the windows whose fingerprint is marked; the text goes."""
    kept = [f for f in documents.schema if f.name != text_col]
    schema = StructType([*kept, StructField("n_words", IntegerType()), StructField("matches", _MATCHES)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little").view(bool)
        for batch in pieces(batches, text_col):
            words = Words.of(batch.column(text_col))
            found: dict[int, list] = {}
            for size in sizes:
                starts, least = words.window_minima(size, min(gram, size))
                hits = starts[marked[(least >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)]]
                for text, start in zip((np.searchsorted(words.first, hits, "right") - 1).tolist(), hits.tolist()):
                    found.setdefault(text, []).append((start - int(words.first[text]), size))
            matches: list[list] = [[] for _ in range(batch.num_rows)]
            for text, places in found.items():
                spelled = words.texts_of(text)
                matches[text] = [{"start": a, "window": b" ".join(spelled[a:a + n]).decode("utf-8", "replace")} for a, n in places]
            columns = [batch.column(f.name) for f in kept]
            columns += [pa.array(np.diff(words.first), pa.int32()),
                        pa.array(matches, pa.list_(pa.struct([("start", pa.int32()), ("window", pa.string())])))]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return documents.mapInArrow(scan, schema)


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Words of each document that lie in a span shared with a benchmark item.

    A span is shared if it holds ``window`` consecutive words of an item, or all words of an item
    that has fewer. Returns the other columns of ``documents`` (give only those that are needed)
    with ``n_words``, ``n_hit`` (words in shared spans), ``spans`` (array of first word and end)
    and ``item_ids`` (sorted strings), one row per input row, repeated rows included. Null and
    empty texts have no words and match nothing; items with a null id count as hits without
    being listed. Items with equal words are matched once and listed each. Columns of the new names are
    replaced.
    """
    documents = documents.drop("n_words", "n_hit", "spans", "item_ids", "matches")
    items = benchmark.select(F.col(item_col).cast("string").alias("item_id"), _item_windows(window)(F.col("text")).alias("windows"))
    items = checkpoint(items.where("size(windows) > 0").withColumn("passage", F.sha2(F.array_join("windows", "\n"), 256)))
    in_passage = items.select("passage", F.explode("windows").alias("window")).distinct()
    windows = checkpoint(in_passage.select("window").distinct().withColumn("fingerprint", _fingerprints(gram)(F.col("window"))))
    sizes = [r[0] for r in windows.select(F.size(F.split("window", " "))).distinct().collect()]  # ten values at most
    scanned = _candidates(documents, text_col, _bitmap(windows), sorted(sizes), gram)
    kept = [c for c in documents.columns if c != text_col]
    scanned = checkpoint(scanned.select(F.monotonically_increasing_id().alias("_row"), *scanned.columns))

    shared = scanned.where("size(matches) > 0").select("_row", F.inline("matches")).join(windows.select("window"), "window")
    size = F.size(F.split("window", " "))
    spans = shared.groupBy("_row").agg(F.array_sort(F.collect_set(F.struct("start", (F.col("start") + size).alias("end")))).alias("all"))
    spans = spans.select("_row", F.expr("""
        aggregate(all, cast(array() as array<struct<start:int,end:int>>), (done, x) ->
            CASE WHEN size(done) > 0 AND x.start <= done[size(done) - 1].end
                 THEN concat(slice(done, 1, size(done) - 1), array(struct(done[size(done) - 1].start AS start,
                             greatest(done[size(done) - 1].end, x.end) AS end)))
                 ELSE concat(done, array(x)) END)""").alias("spans"))
    named = shared.select("_row", "window").distinct().join(in_passage, "window").select("_row", "passage").distinct()
    named = named.join(items.select("passage", "item_id"), "passage").groupBy("_row").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))

    none = F.expr("cast(array() as array<struct<start:int,end:int>>)")
    out = scanned.drop("matches").join(spans, "_row", "left").join(named, "_row", "left")
    return out.select(*kept, "n_words", F.expr("coalesce(aggregate(spans, 0, (n, x) -> n + x.end - x.start), 0)").alias("n_hit"),
                      F.coalesce("spans", none).alias("spans"), F.coalesce("item_ids", F.expr("cast(array() as array<string>)")).alias("item_ids"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark; the item ids as a checksum."""
    found = benchmark_overlap(read(spark, tables_dir, "documents").select("doc_id", "text"), read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.col("n_hit").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"), F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
