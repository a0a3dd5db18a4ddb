"""Ranked search against a score of every pair of document and item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from deskflow.llm import ranked_search
from deskflow.llm.ranked_search import search, term_counts
from tests.llm.texts import documents, odd_rows, words


def terms(text: str | None) -> Counter:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower))


def all_scores(rows: list[tuple], items: list[tuple], most: int) -> list[tuple]:
    found = [(i, c, c.total()) for i, t in rows if (c := terms(t))]
    n, total = len(found), sum(size for _, _, size in found)
    held = Counter(t for _, c, _ in found for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c, size in found:
            m = 50 + 50 * size * n // total
            weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) for t in terms(text)}
            score = sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weight.items() if t in c)
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        out += [(item, rank, x[3], -x[0]) for rank, x in enumerate(sorted(scored)[:most], 1)]
    return sorted(out, key=str)


def test_search_finds_the_best_of_all_documents(spark, monkeypatch):
    rng = random.Random(5)
    rows = odd_rows(rng) + [(i, words(rng, rng.randrange(1, 60))) for i in range(1200)]
    rows += [(2000 + i, "Ka lo mi; KA!") for i in range(70)]  # equal scores
    items = [(i, words(rng, 12)) for i in range(15)] + [(20, None), (21, "..."), (22, "nowhere"), (23, "ka lo"), (23, "ka lo"), (None, "mi ne")]
    docs, queries = documents(spark, rows, "rank"), spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, score int")
    want = all_scores(rows, items, 50)
    assert sorted(map(tuple, search(docs, queries).collect()), key=str) == want
    monkeypatch.setattr(ranked_search, "BATCH_TERMS", 30)
    monkeypatch.setattr(ranked_search, "BLOCK_COUNTS", 200)
    assert sorted(map(tuple, search(docs, queries).collect()), key=str) == want


def test_groups_are_split_down_to_equal_terms(spark, monkeypatch):
    import numpy as np
    import pyarrow as pa

    rng = np.random.default_rng(3)
    lists = [np.flatnonzero(rng.random(12) < 0.5).astype(np.int32) for _ in range(3000)]
    lists = [x if len(x) else np.array([0], np.int32) for x in lists]
    counts = [rng.integers(1, 5, len(x)) for x in lists]
    batch = pa.RecordBatch.from_arrays([pa.array(rng.integers(50, 200, 3000)), pa.array(lists, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))], names=["m", "terms", "counts"])
    weights, item = rng.integers(1, 9000, 12), [0, 3, 4, 7, 9]
    wanted = np.isin(np.arange(12), item)
    monkeypatch.setattr(ranked_search, "_LEAF", 1)
    block = ranked_search.Block(batch, weights)
    documents_, scores = block.search(item, wanted, 1, 50)
    every = np.array([sum(a for t, a in zip(x, block.adds[s:e]) if t in item) for x, s, e in zip(lists, block.starts, block.ends)])
    least = np.sort(every)[-50]
    assert sorted(documents_) == np.flatnonzero(every >= least).tolist()
    assert (every[documents_] == scores).all()


def test_search_over_empty_tables(spark):
    docs, items = documents(spark, [(1, "ka lo")]), spark.createDataFrame([(1, "ka")], "item_id long, text string")
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0
    assert search(documents(spark, [(1, None), (2, "!")]), items).count() == 0


def test_terms_of_a_long_text_are_counted_in_pieces(monkeypatch):
    text = "Ab é1-" * 999 + "x" * 5000
    monkeypatch.setattr(ranked_search, "_PIECE", 100)
    assert {t.decode(): c for t, c in term_counts(text).items()} == {"ab": 999, "é1": 999, "x" * 5000: 1}
