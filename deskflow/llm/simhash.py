"""SimHash near-duplicates, found through Golay-coded keys.

A text's 64-bit fingerprint is the majority vote over the XXH64 hashes of its word shingles.
Fingerprints that differ in at most three bits are linked. Candidates come from an equi-join:

* Three wrong bits spread over four blocks of 16 leave one block clean. Of the 48 other bits,
  one of the two halves then has at most one wrong bit.
* That half is read as a received word of the binary Golay code (23, 12, 7). Two words one bit
  apart share a codeword within four bits of one of them and three of the other. So one side
  of the join gives each half's nearest codeword, the other all codewords within four bits
  (one or six), and every link meets in a key of 16 clean bits and a codeword index.
* Candidates are verified by counting the differing bits.

Equal fingerprints are merged before the join, so exact copies cost nothing there. The links
of one fingerprint are bounded by the number of 64-bit words within three bits of it.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.llm.rows import read
from deskflow.operators.components import connected_components
from deskflow.sources.sinks import checkpoint

# Generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 of the binary Golay code.
GENERATOR = 0b101011100011
MAX_BITS = 3


def _votes(text: str | None, shingle: int) -> int:
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts, ends = [0, *(spaces + 1).tolist()], [*spaces.tolist(), len(line)]
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, ends[width - 1:])], dtype=">u8")
    ones = np.zeros(64, np.int64)
    for block in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text, shingle: int = 3):
    """Column of 64-bit fingerprints (as signed longs). Words are runs of anything but ASCII
    white space, with A-Z lower-cased; repeated shingles count each time. A text of fewer
    words is one shingle; a null text or one without words has fingerprint zero."""

    @F.arrow_udf("bigint")
    def votes(texts: pa.Array) -> pa.Array:
        return pa.array([_votes(t.as_py(), shingle) for t in texts], pa.int64())

    return votes(text)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words divided by the generator polynomial."""
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << bit - 11), rest)
    return rest


@cache
def _errors() -> np.ndarray:
    """For each syndrome, its error patterns of up to four bits: one row of six patterns, the
    lightest first; where there is only one, it fills the row."""
    ones = 1 << np.arange(23)
    patterns, level = [np.zeros(1, np.int64)], {0}
    for _ in range(4):
        level = {p | int(b) for p in level for b in ones if not p & int(b)}
        patterns.append(np.array(sorted(level), np.int64))
    table = np.full((2048, 6), -1, np.int64)
    filled = np.zeros(2048, np.int64)
    for of_weight in patterns:
        for s, p in zip(_syndromes(of_weight).tolist(), of_weight.tolist()):
            table[s, filled[s]] = p
            filled[s] += 1
    return np.where(table < 0, table[:, :1], table)


def golay_keys(fingerprints: np.ndarray, near: bool) -> np.ndarray:
    """Join keys of each fingerprint, one row each: 8 with the nearest codewords, or 48 with all
    codewords within four bits (``near``; some repeat)."""
    x = fingerprints.astype(np.uint64)
    blocks = [(x >> np.uint64(16 * i) & np.uint64(0xFFFF)).astype(np.int64) for i in range(4)]
    keys = []
    for i in range(4):
        a, b, c = (blocks[j] for j in range(4) if j != i)
        for half, word in enumerate((a | (b & 0xFF) << 16, b >> 8 | c << 8)):
            word &= 0x7FFFFF
            errors = _errors()[_syndromes(word)]
            codewords = word[:, None] ^ (errors if near else errors[:, :1])
            keys.append((codewords >> 11) | blocks[i][:, None] << 12 | (2 * i + half) << 28)
    return np.concatenate(keys, axis=1)


def _keys(near: bool):
    @F.arrow_udf("array<bigint>")
    def keys(fingerprints: pa.Array) -> pa.Array:
        rows = golay_keys(fingerprints.to_numpy(zero_copy_only=False).view(np.uint64), near)
        return pa.array([np.unique(r) for r in rows], pa.list_(pa.int64()))

    return keys("fingerprint")


def links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(u, v)``, u < v, of the distinct values in column ``fingerprint`` that differ in
    at most ``max_bits`` bits, each once.

    Both sides are sorted and merged: Spark judges their size by the fingerprints, not by the up to
    48 keys of each, and would otherwise send all keys through the driver to every executor."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}: the keys guarantee no more")
    probe = fingerprints.select(F.col("fingerprint").alias("u"), F.explode(_keys(near=False)).alias("key"))
    index = fingerprints.select(F.col("fingerprint").alias("v"), F.explode(_keys(near=True)).alias("key"))
    near = (F.col("u") != F.col("v")) & (F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= max_bits)
    pairs = probe.join(index.hint("merge"), (probe["key"] == index["key"]) & near)
    return pairs.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()


def near_duplicate_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """Group texts whose fingerprints are linked, directly or through others.

    Returns ``id_col``, ``fingerprint`` (long) and ``component_id``, the smallest id of the
    row's group, one row per input row. Ids may be of any type that sorts, structs included.
    Repeated rows stay and fall into one group. A null id stays null and is never the smallest,
    so a group of such rows alone has a null ``component_id``. Texts without words form one
    group (with any others near fingerprint zero). Other columns are ignored. Tables with
    a row per text or fingerprint are not broadcast: their files look smaller than the rows in memory.
    """
    prints = checkpoint(documents.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("fingerprint")))
    distinct = checkpoint(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    groups = connected_components(links(distinct, max_bits)).hint("merge")
    root = F.coalesce("component", "fingerprint")
    member = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", root.alias("root"))
    smallest = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_print = member.join(smallest.hint("merge"), "root").select("fingerprint", "component_id")
    return prints.join(of_print.hint("merge"), "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints as 16 hexadecimal digits."""
    groups = near_duplicate_groups(read(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
