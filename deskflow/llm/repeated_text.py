"""Removal of every long string that occurred before, anywhere in a corpus.

Text is treated as bytes. A byte is removed if a string of ``length`` bytes around it also starts
earlier. A sorted list of all suffixes would show these strings, but needs a row for every byte of
the corpus. Here strings are grouped by hashes instead, most of them many at a time:

1. The least hash among a string's runs of ``GRAM`` bytes names its bucket, so equal strings share
   one. These least runs sample the text: neighbouring strings with the same one form a fragment,
   of which there is one for some 40 bytes.
2. Fragments are compared by a hash of their whole content first. One that equals an earlier fragment
   is removed as a whole, which settles the inside of all long repeats.
3. Different fragments of one bucket may still share some strings, at the ends of repeats, and
   periodic ones repeat their own. Only these fragments fetch their text, and their strings are
   compared one bucket at a time. The strings of a bucket with very many fragments go to tasks of
   their own by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.llm.rows import pieces, read
from deskflow.llm.words import mixed, text_bytes
from deskflow.sources.sinks import checkpoint

LENGTH, GRAM = 100, 24
BUCKET_FRAGMENTS = 50_000
_ORDER = ("least", "content", "doc", "text_key", "start")
FRAGMENT_STRINGS = 128
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]
_FRAGMENT = "least bigint, content bigint, doc bigint, text_key int, start int, strings int, periodic boolean"
_SPELLED = f"{_FRAGMENT}, spelled binary"
_FOUND = "least bigint, doc bigint, text_key int, start int, strings int, repeated boolean"


def _eights(data: np.ndarray) -> np.ndarray:
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def _string_hashes(data: np.ndarray, at: np.ndarray, lengths: np.ndarray | int, odd: np.uint64) -> np.ndarray:
    """Hashes of strings of at least eight bytes that start at ``at``."""
    eights = _eights(data)
    h = np.zeros(len(at), np.uint64) + np.asarray(lengths).astype(np.uint64)
    for step in range(0, int(np.max(lengths, initial=0)), 8):
        here = np.minimum(step, lengths - 8)
        h = np.where(step < lengths, mixed(h * odd ^ eights[at + here]), h)
    return h


def fragments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Fragments of several texts: text number, first string's start in the text, number of strings,
    least hash, hash of the content, and whether the fragment may repeat strings of its own."""
    n = len(data) - 8 - length + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64, bool))
    eights, gram = _eights(data), min(GRAM, length // 8 * 8)
    grams = np.zeros(len(data) - 8 - gram + 1, np.uint64)
    for step in range(0, gram, 8):
        grams = mixed(grams * _ODD[0] ^ eights[step:step + len(grams)])
    least, reach, window = grams, 1, length - gram + 1
    while 2 * reach <= window:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    least = np.minimum(least[:n], least[window - reach:window - reach + n])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = text[:n] == text[length - 1:length - 1 + n]
    begins = np.ones(n, bool)
    begins[1:] = (least[1:] != least[:-1]) | (whole[1:] != whole[:-1]) | (text[1:n] != text[:n - 1])
    at = np.flatnonzero(begins)
    begins |= (np.arange(n) - np.repeat(at, np.diff(at, append=n))) % FRAGMENT_STRINGS == 0
    starts = np.flatnonzero(begins)
    strings = np.diff(starts, append=n)
    starts, strings = starts[whole[starts]], strings[whole[starts]]
    content = _string_hashes(data, starts, strings + length - 1, _ODD[1])
    # Equal strings hold the least run at the same place, so a fragment can only repeat itself if
    # one of its strings starts with that run and another one follows.
    leads = np.concatenate([[0], np.cumsum(grams[:n] == least)])
    periodic = leads[starts + strings - 1] > leads[starts]
    return text[starts], starts - offsets[text[starts]], strings, least[starts], content, periodic


def _batch(schema: str, *columns: np.ndarray) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    arrays = [pa.array(c.view(np.int64) if isinstance(c, np.ndarray) and c.dtype == np.uint64 else c, kinds[k]) for c, (_, k) in zip(columns, fields)]
    return pa.RecordBatch.from_arrays(arrays, names=[f for f, _ in fields])


def _later(content: list[np.ndarray], place: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Order by content and place in the corpus, and which of the ordered rows hold what an earlier
    place holds. Copies of a row have its place, so they don't count as later."""
    order = np.lexsort([*place[::-1], *content[::-1]])
    same = np.ones(len(order), bool)
    for key in content:
        same[1:] &= key[order[1:]] == key[order[:-1]]
    same[:1] = False
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    return order, np.any([key[order] != key[order[first]] for key in place], axis=0)


def _cut(length: int):
    """Fragments of all texts. Copies within a block of texts are settled here: the later ones have
    no strings left to compare and are marked by a negative count."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def settled() -> pa.RecordBatch:
            least, content, doc, key, start, strings, periodic = (np.concatenate(c) for c in zip(*held))
            order, later = _later([least, content], [doc, key, start])
            # Settled rows spread over the tasks by their place.
            least, strings = least[order], np.where(later, -1, 1) * strings[order]
            least = np.where(later, mixed(doc[order].view(np.uint64) ^ start[order].astype(np.uint64)), least)
            return _batch(_FRAGMENT, least, content[order], doc[order], key[order], start[order], strings, periodic[order])

        for batch in pieces(batches, "text", 2 << 20):
            text, start, strings, least, content, periodic = fragments(*text_bytes(batch.column("text")), length)
            doc, key = (batch.column(c).to_numpy(zero_copy_only=False)[text] for c in ("doc", "text_key"))
            held.append((least, content, doc, key, start, strings, periodic))
            if sum(len(h[0]) for h in held) > 500_000:
                yield settled()
                held.clear()
        if held:
            yield settled()

    return cut


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by bucket, content and place: repeated fragments, and the first ones of
    contents that share a bucket with other contents or may repeat themselves."""
    before, waiting = None, None
    for batch in batches:
        table = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in batch.schema.names}
        done = table["strings"] < 0
        if done.any():
            yield _batch(_FOUND, *[table[n][done] for n in ("least", "doc", "text_key", "start")], -table["strings"][done], np.ones(done.sum(), bool))
        least, content, *place = (table[n][~done] for n in ("least", "content", "doc", "text_key", "start", "strings", "periodic"))
        if not len(least):
            continue
        same = np.zeros(len(least), bool)
        same[1:] = (least[1:] == least[:-1]) & (content[1:] == content[:-1])
        same[0] = before is not None and before[0] == (least[0], content[0])
        leads = np.maximum.accumulate(np.where(same, -1, np.arange(len(least))))  # -1: in an earlier batch
        own = [np.where(leads < 0, before[1][k] if before else 0, place[k][leads]) for k in range(3)]
        before = (least[-1], content[-1]), [o[-1] for o in own]
        repeated = same & np.any([place[k] != own[k] for k in range(3)], axis=0)
        yield _batch(_FOUND, least[repeated], *[p[repeated] for p in place[:-1]], np.ones(repeated.sum(), bool))
        first = [c[~same] for c in (least, *place)]
        if waiting is not None:
            first = [np.concatenate([w, f]) for w, f in zip(waiting[0], first)]
        # The last one may share its bucket with the next batch's first.
        shares = np.zeros(len(first[0]) + 1, bool)
        shares[1:-1] = first[0][1:] == first[0][:-1]
        shares[0] = waiting is not None and waiting[1]
        open_ = shares[:-1] | shares[1:] | first[-1]
        open_[-1:] = False
        yield _batch(_FOUND, *[f[open_] for f in first[:-1]], np.zeros(open_.sum(), bool))
        if len(first[0]):
            waiting = [f[-1:] for f in first], bool(shares[-2] or first[-1][-1])
    if waiting is not None and waiting[1]:
        yield _batch(_FOUND, *waiting[0][:-1], np.zeros(1, bool))


def _spell(length: int):
    """Add their text to the fragments listed for each document. Those of wide buckets are cut into
    their strings, each a fragment of its own named by two hashes."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 20):
            data, offsets = text_bytes(batch.column("text"))
            listed = batch.column("fragments")
            rows = listed.flatten()
            text = np.repeat(np.arange(batch.num_rows), pc.list_value_length(listed).to_numpy(zero_copy_only=False))
            least, start, strings, wide = (rows.field(n).to_numpy(zero_copy_only=False) for n in ("least", "start", "strings", "wide"))
            doc, key = (batch.column(c).to_numpy(zero_copy_only=False)[text] for c in ("doc", "text_key"))
            a = offsets[text] + start
            narrow = np.flatnonzero(~wide)
            spelled = [data[x:y].tobytes() for x, y in zip(a[narrow].tolist(), (a + strings + length - 1)[narrow].tolist())]
            none = np.zeros(len(narrow), np.int64)
            yield _batch(_SPELLED, least[narrow], none, *[c[narrow] for c in (doc, key, start, strings)], none.astype(bool), spelled)
            row = np.repeat(np.flatnonzero(wide), strings[wide])
            within = np.arange(len(row)) - np.repeat(np.cumsum(strings[wide]) - strings[wide], strings[wide])
            hashes = [_string_hashes(data, a[row] + within, length, odd) for odd in _ODD]
            yield _batch(_SPELLED, *hashes, doc[row], key[row], start[row] + within, np.ones(len(row), np.int32), np.zeros(len(row), bool), [None] * len(row))

    return spell


def _sort_buckets(length: int):
    """Of rows sorted by bucket: the strings that an earlier fragment holds."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []

        def repeated() -> pa.RecordBatch:
            a, b, doc, key, start = (np.concatenate(c) for c in zip(*held))
            order, later = _later([a, b], [doc, key, start])
            doc, key, start = (c[order[later]] for c in (doc, key, start))
            order = np.lexsort((start, key, doc))
            doc, key, start = doc[order], key[order], start[order]
            begins = np.ones(len(doc), bool)  # neighbouring strings make one row
            begins[1:] = (doc[1:] != doc[:-1]) | (key[1:] != key[:-1]) | (start[1:] - start[:-1] > 1)
            at = np.flatnonzero(begins)
            last = np.append(at[1:], len(doc))[:len(at)] - 1
            return _batch(_FOUND, np.zeros(len(at), np.int64), doc[at], key[at], start[at], start[last] - start[at] + 1, np.ones(len(at), bool))

        bucket = None
        for batch in batches:
            for some in pieces(iter([batch]), "spelled", 1 << 20):
                least, doc, key, start, strings = (some.column(n).to_numpy(zero_copy_only=False) for n in ("least", "doc", "text_key", "start", "strings"))
                data = np.frombuffer(b"".join(some.column("spelled").to_pylist()) + bytes(8), np.uint8)
                row = np.repeat(np.arange(len(least)), strings)
                within = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
                at = (np.cumsum(strings + length - 1) - strings - length + 1)[row] + within
                a, b = (_string_hashes(data, at, length, odd) for odd in _ODD)
                cols = [a, b, doc[row], key[row], start[row] + within]
                if sum(len(h[0]) for h in held) > 1_000_000:
                    # Only whole buckets are settled; the one that goes on here is kept.
                    goes_on = least[row] == bucket
                    held.append([c[goes_on] for c in cols])
                    if not goes_on.all():
                        yield repeated()
                        held.clear()
                    cols = [c[~goes_on] for c in cols]
                held.append(cols)
                bucket = least[-1]
        if held:
            yield repeated()

    return sort


def _keep(length: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("found")):
                data, kept, at, merged = (text.as_py() or "").encode(), [], 0, []
                if spans.is_valid:
                    starts, strings = (spans.values.field(n).to_numpy() for n in ("start", "strings"))
                    order = np.argsort(starts, kind="stable")
                    ends = np.maximum.accumulate(starts[order] + strings[order] + length - 1)
                    begins = np.flatnonzero(np.append(True, starts[order][1:] > ends[:-1]))
                    merged = list(zip(starts[order][begins].tolist(), ends[np.append(begins[1:], len(ends)) - 1].tolist()))
                for a, b in merged:
                    kept.append(data[at:a])
                    at = b
                kept.append(data[at:])
                rows.append((len(data), [{"start": a, "end": b} for a, b in merged], b"".join(kept)))
            n, spans, kept = zip(*rows)
            others = [c for c in batch.schema.names if c not in ("text", "found")]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], pa.array(n, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())],
                                             names=[*others, "n_bytes", "removed", "kept"])

    return keep


def remove_repeats(documents: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text",
                   bucket_fragments: int = BUCKET_FRAGMENTS) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts earlier: in a
    document with a smaller id, or before in the same one, overlaps included. Strings are judged on
    the input, not on what is left, and never reach across documents.

    Returns ``id_col`` (a long), ``n_bytes``, ``removed`` (spans of removed bytes) and ``kept`` (the
    remaining bytes, which may cut a character apart), one row per input row. A null text is empty.
    Null ids come before all others. Rows with equal id and text are one document, so a repeated row
    keeps what the first one keeps; different texts under one id follow each other in a fixed order.
    Other columns are ignored. Buckets of over ``bucket_fragments`` fragments are dealt by string.
    """
    if length < 16:
        raise ValueError("strings of fewer than 16 bytes can't be told apart by their samples")
    texts = documents.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("doc"), F.hash(F.col(text_col)).alias("text_key"),
                             F.coalesce(text_col, F.lit("")).alias("text"))
    cut = texts.mapInArrow(_cut(length), _FRAGMENT).repartition("least")
    found = checkpoint(cut.sortWithinPartitions(*_ORDER).mapInArrow(_settle, _FOUND))

    open_ = found.where("NOT repeated")
    wide = open_.groupBy("least").agg((F.count(F.lit(1)) > bucket_fragments).alias("wide"))
    listed = open_.join(wide, "least").groupBy("doc", "text_key").agg(F.collect_set(F.struct("least", "start", "strings", "wide")).alias("fragments"))
    spelled = checkpoint(texts.join(listed, ["doc", "text_key"]).select("doc", "text_key", "text", "fragments").mapInArrow(_spell(length), _SPELLED))
    narrow = spelled.where("spelled IS NOT NULL").repartition("least").sortWithinPartitions("least").mapInArrow(_sort_buckets(length), _FOUND)
    strings = spelled.where("spelled IS NULL").drop("spelled").repartition("least").sortWithinPartitions(*_ORDER).mapInArrow(_settle, _FOUND)
    shared = narrow.unionByName(strings.where("repeated"))

    spans = found.where("repeated").unionByName(shared).groupBy("doc", "text_key").agg(F.collect_list(F.struct("start", "strings")).alias("found"))
    out = texts.join(spans, ["doc", "text_key"], "left").select("doc", "text", "found")
    kept = out.mapInArrow(_keep(length), "doc bigint, n_bytes bigint, removed array<struct<start:int,end:int>>, kept binary")
    return kept.select(F.when(F.col("doc") != -(1 << 63), F.col("doc")).alias(id_col), "n_bytes", "removed", "kept")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without its repeated strings, as counts and a checksum."""
    kept = remove_repeats(read(spark, tables_dir, "documents"))
    removed = F.expr("aggregate(removed, 0L, (n, x) -> n + x.end - x.start)")
    return kept.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
