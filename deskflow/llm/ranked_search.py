"""Ranked lexical search: the best documents for each item of a query set.

A document's score is a sum over the item's terms, where rare terms weigh more, repeats count less
and less, and long documents are marked down. One pass over the texts keeps each document's length
and its counts of the query set's terms, and a second one ranks:

Documents come in blocks. In a block each term has a bitmap of the documents that hold it. For an
item, these bitmaps split the block into groups of documents that hold the same of its terms, and
a group's greatest possible score is known from the terms alone. Groups are split and scored in
descending order of that bound, until the best documents found so far score more than any group
left can. No document that belongs in the result is passed over.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from deskflow.llm.rows import pieces, read
from deskflow.llm.words import WORD
from deskflow.sources.sinks import checkpoint

MOST = 50
BATCH_TERMS = 1 << 18
BLOCK_COUNTS = 1 << 22
_LEAF = 512
_PIECE = 1 << 20
_BETWEEN = re.compile(rb"[^0-9a-z\x80-\xff]")
_COUNTED = "id bigint, n bigint, terms array<int>, counts array<bigint>"


def term_counts(text: str | None) -> Counter[bytes]:
    """How often each term occurs in a text: runs of ASCII letters and digits and of characters
    beyond ASCII, with A to Z in lower case. Works in pieces that end between terms."""
    data, counts, at = (text or "").encode().lower(), Counter(), 0
    while at < len(data):
        cut = _BETWEEN.search(data, at + _PIECE)
        end = cut.start() if cut else len(data)
        counts.update(WORD.findall(data, at, end))
        at = end
    return counts


@F.arrow_udf(ArrayType(BinaryType()))
def distinct_terms(texts: pa.Array) -> pa.Array:
    return pa.array([sorted(term_counts(t)) for t in texts.to_pylist()], pa.list_(pa.binary()))


def _item_batches(items: DataFrame) -> Iterator[list[tuple]]:
    """Items with their terms, in lists of ``BATCH_TERMS`` terms at most or one larger item."""
    batch, size = [], 0
    for item, terms in items.toLocalIterator():
        if batch and size + len(terms) > BATCH_TERMS:
            yield batch
            batch, size = [], 0
        batch.append((item, [bytes(t) for t in terms]))
        size += len(terms)
    if batch:
        yield batch


def _counted(documents: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and its counts of the numbered ones."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            n, terms, counts = [], [], []
            for text in batch.column("text"):
                found = term_counts(text.as_py())
                known = [(number[t], c) for t, c in found.items() if t in number]
                n.append(found.total())
                terms.append([t for t, _ in known])
                counts.append([c for _, c in known])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                names=["id", "n", "terms", "counts"])

    return documents.mapInArrow(scan, _COUNTED)


class Block:
    """Some documents with what each of their terms adds to a score, by document and by term."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray):
        lists, counts = batch.column("terms"), batch.column("counts").flatten().to_numpy()
        self.size = batch.num_rows
        self.ends = np.cumsum(np.diff(lists.offsets.to_numpy()))
        self.starts = np.concatenate([[0], self.ends[:-1]])
        self.terms = lists.flatten().to_numpy()
        lengths = np.repeat(batch.column("m").to_numpy(), self.ends - self.starts)
        self.adds = weights[self.terms] * (1_000_000_000 * counts // (1000 * counts + 20 * lengths))
        order = np.argsort(self.terms, kind="stable")
        self.documents = np.repeat(np.arange(self.size), self.ends - self.starts)[order]
        present, at = np.unique(self.terms[order], return_index=True)
        self.place = dict(zip(present.tolist(), zip(at.tolist(), [*at[1:].tolist(), len(order)])))
        self.most = dict(zip(present.tolist(), np.maximum.reduceat(self.adds[order], at).tolist())) if len(at) else {}
        self.bitmaps: dict[int, int] = {}

    def holding(self, term: int) -> int:
        """Bitmap of the documents that hold a term."""
        if term not in self.bitmaps:
            a, b = self.place[term]
            bits = np.zeros(self.size, bool)
            bits[self.documents[a:b]] = True
            self.bitmaps[term] = int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")
        return self.bitmaps[term]

    def scores(self, group: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a bitmap and their scores over the ``wanted`` terms."""
        bits = np.frombuffer(group.to_bytes(self.size // 8 + 1, "little"), np.uint8)
        documents = np.flatnonzero(np.unpackbits(bits, bitorder="little").view(bool))
        widths = self.ends[documents] - self.starts[documents]
        first = np.cumsum(widths) - widths
        at = np.repeat(self.starts[documents] - first, widths) + np.arange(widths.sum())
        return documents, np.add.reduceat(self.adds[at] * wanted[self.terms[at]], first)

    def search(self, terms: list[int], wanted: np.ndarray, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the ``most`` best of those that score ``least`` or more."""
        terms = sorted((t for t in terms if t in self.most), key=self.most.__getitem__, reverse=True)
        groups = [(-sum(self.most[t] for t in terms), 0, (1 << self.size) - 1)]
        found, scored = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while groups and -groups[0][0] >= least:
            bound, depth, group = heapq.heappop(groups)
            if -depth == len(terms) or group.bit_count() <= _LEAF:
                documents, scores = self.scores(group, wanted)
                good = scores >= least
                found, scored = np.concatenate([found, documents[good]]), np.concatenate([scored, scores[good]])
                if len(scored) >= most:
                    least = int(np.partition(scored, -most)[-most])
                    found, scored = found[scored >= least], scored[scored >= least]
                continue
            term = terms[-depth]
            inside = group & self.holding(term)
            if inside:
                heapq.heappush(groups, (bound, depth - 1, inside))
            if group != inside:
                heapq.heappush(groups, (bound + self.most[term], depth - 1, group ^ inside))
        return found, scored


def _ranked(counted: DataFrame, items: list[list[int]], weights: list[int], most: int) -> DataFrame:
    """The best documents of each task for each item, with their scores."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, wanted = np.array(weights, np.int64), np.zeros(len(weights), bool)
        best = [(np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.int64))] * len(items)
        for batch in _blocks(batches):
            block = Block(batch, weight)
            ids, unknown = batch.column("id").fill_null(0).to_numpy(), batch.column("id").is_null().to_numpy(zero_copy_only=False)
            for i, terms in enumerate(items):
                scores = best[i][2]
                wanted[terms] = True
                documents, scored = block.search(terms, wanted, int(scores[-1]) if len(scores) == most else 1, most)
                wanted[terms] = False
                if len(documents):
                    together = [np.concatenate(x) for x in zip(best[i], (ids[documents], unknown[documents], scored))]
                    order = np.lexsort((together[0], together[1], -together[2]))[:most]
                    best[i] = tuple(x[order] for x in together)
        numbers = np.repeat(np.arange(len(items), dtype=np.int32), [len(b[0]) for b in best])
        id_, unknown, score = (np.concatenate([b[k] for b in best]) for k in range(3))
        yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(id_, mask=unknown), pa.array(score)], names=["item", "id", "score"])

    return counted.mapInArrow(rank, "item int, id bigint, score bigint")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with ``BLOCK_COUNTS`` counts at most, or one document."""
    for batch in batches:
        start, offsets = 0, batch.column("terms").offsets.to_numpy()
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BLOCK_COUNTS, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def search(documents: DataFrame, items: DataFrame, most: int = MOST, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``most`` best documents for each row of ``items``: ``item_col``, ``rank``, ``id_col`` (a
    long) and ``score``.

    Documents that share no term with an item are not listed for it, so an item may have fewer rows
    or none. Equal scores go by ascending id, null ids last. Repeated documents each take a rank, and
    repeated items each get their rows. Null texts have no terms. Other columns are ignored. Items
    are answered in batches of ``BATCH_TERMS`` terms, each with a pass over the documents.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    item_type = items.schema[item_col].dataType.simpleString()
    out = spark.createDataFrame([], f"`{item_col}` {item_type}, rank int, `{id_col}` bigint, score bigint")
    for batch in _item_batches(items.select(item_col, distinct_terms(F.col(item_text_col)))):
        number: dict[bytes, int] = {}
        wanted = [[number.setdefault(t, len(number)) for t in terms] for _, terms in batch]
        counted = checkpoint(_counted(texts, number))
        n, total = counted.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
        if not n:
            continue
        held = dict(counted.select(F.explode("terms")).groupBy("col").count().collect())  # a row for each term of the batch
        weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * held.get(t, 0) + 1))) for t in range(len(number))]
        marked_down = F.expr(f"50 + CAST(n AS DECIMAL(19, 0)) * CAST({50 * n} AS DECIMAL(19, 0)) DIV {total}").alias("m")
        best = _ranked(counted.where("size(terms) > 0").select("id", marked_down, "terms", "counts"), wanted, weights, most)
        place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id")))
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(batch)], f"item int, name {item_type}")
        ranked = best.withColumn("rank", place).where(F.col("rank") <= most).join(names, "item")
        out = out.unionAll(ranked.select("name", "rank", "id", "score"))
    return out


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents nearest to each benchmark item by their words."""
    return search(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
