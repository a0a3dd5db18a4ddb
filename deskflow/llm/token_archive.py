"""Token ids of a corpus in a compressed table that can be read at any place.

The archive is a Parquet table with one row per shard: some hundred thousand consecutive ids of
documents in ascending id order. A shard is compressed by Re-Pair: frequent pairs of neighbouring
symbols are replaced by new symbols until none is frequent, and the row keeps the rules, the
length that each rule expands to, and the symbols left. Expansion lengths lead to any token
without expanding what stands before it. Pairs never reach across documents.

Spark writes the table, so a lost executor's shards are written again by another task, and it may
lie in any store that Spark reaches.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskflow.llm.byte_level import Encoder
from deskflow.llm.rows import pieces, read
from deskflow.sources.sinks import new_work_folder

SHARD = ("part int, shard int, part_offset bigint, n_tokens bigint, first_symbol int, doc_ids binary, "
         "doc_symbols binary, rules binary, rule_lengths binary, symbols binary")
_SLOTS = 1 << 18


@dataclass
class Grammar:
    """``rules[r]`` are the two symbols behind symbol ``first + r``; smaller symbols are ids."""

    first: int
    rules: np.ndarray
    lengths: np.ndarray

    def lengths_of(self, symbols: np.ndarray) -> np.ndarray:
        """Number of ids each symbol expands to."""
        return np.concatenate([np.ones(1, np.int64), self.lengths])[np.maximum(symbols.astype(np.int64) - self.first + 1, 0)]

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """All ids behind ``symbols``."""
        at, spelled = np.cumsum(self.lengths) - self.lengths, np.zeros(int(self.lengths.sum()), np.int64)
        for rule, (a, b) in enumerate(self.rules.tolist()):  # rules only use earlier ones
            start = end = int(at[rule])
            for part in (a, b):
                earlier = part - self.first
                if earlier < 0:
                    spelled[end], end = part, end + 1
                else:
                    width = int(self.lengths[earlier])
                    spelled[end:end + width], end = spelled[at[earlier]:at[earlier] + width], end + width
        widths = self.lengths_of(symbols)
        out = np.repeat(symbols, widths)
        ruled = np.flatnonzero(symbols >= self.first)
        own = widths[ruled]
        places = np.repeat(at[symbols[ruled] - self.first] - np.cumsum(own) + own, own) + np.arange(own.sum())
        out[out >= self.first] = spelled[places]
        return out

    def slice(self, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the expansion; only symbols that overlap it are expanded."""
        ends = np.cumsum(self.lengths_of(symbols))
        a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        before = int(ends[a - 1]) if a else 0
        return self.expand(symbols[a:b])[start - before:stop - before]


def compress(ids: np.ndarray, last: np.ndarray, first: int, least: int = 64) -> tuple[Grammar, np.ndarray, np.ndarray]:
    """Re-Pair over ``ids``, all below ``first``; ``last`` marks each document's last id.

    Each round counts pairs and replaces all that are at least 1/256 as frequent as the most
    frequent one, until none occurs ``least`` times or symbols run out. Once a round has replaced
    every frequent pair, only pairs with a symbol of that round can be frequent in the next. Returns
    the grammar, the symbols left and their ``last`` marks.
    """
    # Two bytes a symbol, if that leaves room for rules.
    kind, bits, most_symbols = (np.uint32, 16, 1 << 16) if first < 60_000 else (np.uint64, 20, 1 << 20)
    symbols, rules, lengths, settled = ids.astype(kind), np.zeros((0, 2), np.int64), np.zeros(0, np.int64), 0
    while len(symbols) > 1 and first + len(rules) < most_symbols:
        fresh = symbols >= settled
        places = np.flatnonzero((fresh[:-1] | fresh[1:]) & ~last[:-1])
        pairs = (symbols[:-1] << bits | symbols[1:])[places]
        ordered = np.sort(pairs)
        later = ordered[least - 1:]
        frequent = np.unique(later[later == ordered[:len(later)]])
        if not len(frequent):
            break
        counts = np.searchsorted(ordered, frequent, "right") - np.searchsorted(ordered, frequent)
        chosen = frequent[counts >= max(least, counts.max() // 256)][:most_symbols - first - len(rules)]
        # Pairs are looked up in slots; of chosen pairs that share one, the others wait for the next round.
        in_slot = np.full(_SLOTS, chosen[0], kind)
        in_slot[_slots(chosen)] = chosen
        chosen = chosen[in_slot[_slots(chosen)] == chosen]
        found = np.flatnonzero(in_slot[_slots(pairs)] == pairs)
        # Of places that overlap in a row, take every other one.
        at = places[found]
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
        taken = (np.arange(len(at)) - run) % 2 == 0
        at = at[taken]
        if len(chosen) == len(frequent):
            settled = first + len(rules)
        symbols[at] = first + len(rules) + np.searchsorted(chosen, pairs[found[taken]])
        last[at] = last[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, last = symbols[keep], last[keep]
        new = np.stack([chosen >> bits, chosen & (1 << bits) - 1], axis=1).astype(np.int64)
        widths = Grammar(first, rules, lengths).lengths_of(new)
        rules, lengths = np.concatenate([rules, new]), np.concatenate([lengths, widths.sum(axis=1)])
    return Grammar(first, rules, lengths), symbols.astype(np.int64), last


def _slots(pairs: np.ndarray) -> np.ndarray:
    return (pairs * 0x9E3779B1 >> 14) & _SLOTS - 1


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs, so that known words stay known. Spark
    runs a task on each core, so the library is kept from starting threads of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(tokenizer)


def _packed(values: np.ndarray, kind: str) -> bytes:
    return values.astype(kind).tobytes()


def write_archive(documents: DataFrame, path: str, tokenizer: str, end_id: int = 0, id_col: str = "doc_id",
                  text_col: str = "text", shard_bytes: int = 3 << 19) -> None:
    """Encode every whole text, append ``end_id`` and write the archive to the new folder ``path``.

    ``tokenizer`` is the content of a tokenizer file. Documents follow each other by ascending
    ``id_col`` (a long); null ids come first and equal ids in any order. A null text is empty.
    A shard holds about ``shard_bytes`` of text, or one longer text.
    """

    def encoded(batches: Iterator[pa.RecordBatch], encode: Encoder) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Documents of each shard, their ids and where each one's end; some shards are encoded at
        once, as they share most of their words."""
        for several in pieces(batches, text_col, 4 * shard_bytes):
            ids, stops = encode([t or "" for t in several.column(text_col).to_pylist()], end_id)
            row = start = 0
            for batch in pieces(iter([several]), text_col, shard_bytes):
                ends = stops[row:row + batch.num_rows]
                yield batch, ids[start:ends[-1]], ends - start
                row, start = row + batch.num_rows, int(ends[-1])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, part, offset = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        for shard, (batch, ids, stops) in enumerate(encoded(batches, encode)):
            last = np.zeros(len(ids), bool)
            last[stops - 1] = True
            grammar, symbols, last = compress(ids, last, encode.size)
            ends = np.flatnonzero(last) + 1
            doc_ids = pc.fill_null(batch.column(id_col), np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
            row = [part, shard, offset, len(ids), grammar.first, _packed(doc_ids, "<i8"), _packed(np.diff(ends, prepend=0), "<u4"),
                   _packed(grammar.rules, "<u4"), _packed(grammar.lengths, "<u4"), _packed(symbols, "<u2" if grammar.first < 60_000 else "<u4")]
            offset += len(ids)
            kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), *[pa.binary()] * 5)
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names=[c.split()[0] for c in SHARD.split(", ")])

    width = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col(id_col).cast("long").alias(id_col), text_col)
    rows.repartitionByRange(width, id_col).sortWithinPartitions(id_col).mapInArrow(shards, SHARD).write.parquet(path)


def _open(row: dict) -> tuple[Grammar, np.ndarray, np.ndarray, np.ndarray]:
    """Grammar, symbols, document ids and number of symbols of each document of a shard."""
    doc_symbols = np.frombuffer(row["doc_symbols"], "<u4").astype(np.int64)
    grammar = Grammar(row["first_symbol"], np.frombuffer(row["rules"], "<u4").reshape(-1, 2).astype(np.int64),
                      np.frombuffer(row["rule_lengths"], "<u4").astype(np.int64))
    symbols = np.frombuffer(row["symbols"], "<u2" if grammar.first < 60_000 else "<u4").astype(np.int64)
    return grammar, symbols, np.frombuffer(row["doc_ids"], "<i8"), doc_symbols


def _parts(shards: DataFrame) -> DataFrame:
    """One row per written partition: ``part``, its ids ``n`` and the ids ``before`` it. That is small
    enough to broadcast, so that the shards themselves stay where they are read."""
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select("part", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """The archive's ids from ``start`` to ``stop`` (not included), counted over all documents.

    One row per shard that holds some of them: ``start`` of its first one and ``ids`` (little-endian
    unsigned 32-bit integers). Other partitions' files are skipped by their statistics, and only
    symbols that overlap the range are expanded. A range beyond the archive gives no rows."""
    shards = spark.read.schema(SHARD).parquet(path)
    parts = _parts(shards).where((F.col("before") < stop) & (F.col("before") + F.col("n") > start))
    least, most = parts.agg(F.min("part"), F.max("part")).first()
    near = shards.where(F.col("part").between(least, most)) if least is not None else shards.where("false")
    near = near.join(F.broadcast(parts.select("part", "before")), "part").withColumn("start", F.expr("before + part_offset"))
    near = near.where((F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start) & F.lit(start < stop)).select(
        "start", "n_tokens", "first_symbol", "doc_ids", "doc_symbols", "rules", "rule_lengths", "symbols")

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                grammar, symbols, _, _ = _open(row)
                first = max(start - row["start"], 0)
                ids = grammar.slice(symbols, first, min(stop - row["start"], row["n_tokens"]))
                yield pa.RecordBatch.from_arrays([pa.array([row["start"] + first]), pa.array([_packed(ids, "<u4")], pa.binary())], names=["start", "ids"])

    return near.mapInArrow(slices, "start bigint, ids binary")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive's documents: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit integers)."""
    shards = spark.read.schema(SHARD).parquet(path)
    placed = shards.join(F.broadcast(_parts(shards).drop("n")), "part").withColumn("start", F.expr("before + part_offset")).drop("before", "part", "shard", "part_offset")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                grammar, symbols, doc_ids, doc_symbols = _open(row)
                sizes = np.add.reduceat(grammar.lengths_of(symbols), np.cumsum(doc_symbols) - doc_symbols)
                ids, ends = grammar.expand(symbols).astype("<u4"), np.cumsum(sizes)
                null = doc_ids == np.iinfo(np.int64).min
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, mask=null), pa.array(row["start"] + ends - sizes), pa.array(sizes),
                     pa.array([ids[b - n:b].tobytes() for b, n in zip(ends.tolist(), sizes.tolist())], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return placed.mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file's content; by default that of ``byte_bpe_50k.json`` in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def document_archive(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the archive of all documents, read it back, and return each one's place and checksum."""
    folder = new_work_folder(spark)
    write_archive(read(spark, tables_dir, "documents"), folder, read_tokenizer(tokenizer_path))
    return read_archive(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
