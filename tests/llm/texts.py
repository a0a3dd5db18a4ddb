"""Small made-up tables for the operators' tests: invented words, no real text."""

from __future__ import annotations

import random

SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "sa", "té", "vo", "x")


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(SYLLABLES) for _ in range(rng.randrange(1, 4))) for _ in range(n))


def documents(spark, rows: list[tuple], extra: str = ""):
    """Rows of (doc_id, text) over several partitions; ``extra`` names a column that holds text."""
    schema = "doc_id long, text string" + (f", {extra} string" if extra else "")
    return spark.createDataFrame([(*r, "kept") if extra else r for r in rows], schema).repartition(3)


def odd_rows(rng: random.Random) -> list[tuple]:
    """Null and empty texts, one without letters, a long one, and repeated rows."""
    long = words(rng, 3000)
    return [(900, None), (901, ""), (902, "  \n "), (903, "12 !?"), (904, long), (905, long), (906, "Ka Lo"), (906, "Ka Lo"), (None, "mi ne ru")]


class Groups:
    """Union-find over ids, for brute-force components."""

    def __init__(self, ids):
        self.up = {i: i for i in ids}

    def root(self, i):
        while self.up[i] != i:
            i = self.up[i]
        return i

    def link(self, a, b):
        a, b = self.root(a), self.root(b)
        self.up[max(a, b)] = min(a, b)
