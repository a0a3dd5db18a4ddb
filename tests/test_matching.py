"""Suggestions for rejected requests against comparisons of all pairs. Names and domains are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from deskflow.operators.matching import domain_suggestions, name_matches

ACCEPTED = "domain string, company_id string, company_name string, employees long"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_domain_suggestions_compare_as_all_pairs_do(spark):
    rng = random.Random(4)
    known = sorted({"".join(rng.choices("abé.", k=rng.randrange(1, 6))) for _ in range(150)}) + ["www.ab", "x" * 300]
    typed = [("" if rng.random() < 0.7 else "www.") + "".join(rng.choices("abé.", k=rng.randrange(0, 6))) for _ in range(150)] + [None, "", "x" * 299, "ab", "www."]
    rejected = spark.createDataFrame([(i, "n", d) for i, d in enumerate(typed)], "request_id long, name string, requested_domain string")
    accepted = spark.createDataFrame([(d, f"c{i % 50}" if i % 7 else None, None, 1) for i, d in enumerate(known)], ACCEPTED)
    index = spark.createDataFrame([(d, f"c{i % 60}", False) for i, d in enumerate(known)] + [(known[0], "c49", True)], "domain string, company_id string, is_alias boolean")
    ids = {r.company_id for r in accepted.collect()}
    want = [(q, r.domain, r.company_id, edits(re.sub(r"^www\.", "", q), r.domain), n)
            for q, n in Counter(typed).items() if q for r in index.collect() if r.company_id in ids and edits(re.sub(r"^www\.", "", q), r.domain) <= 1]
    got = [tuple(r) for r in domain_suggestions(rejected, accepted, index).collect()]
    assert sorted(got) == sorted(want) and len(want) > 100


def test_name_matches_compare_as_all_pairs_do(spark):
    rng = random.Random(6)
    words = ["Acme", "Group", "GmbH", "Nord", "Süd", "株式会社", "data", "LAB", "7"]

    def name():
        return rng.choice([" ", ", ", "-"]).join(rng.choices(words, weights=range(1, 10), k=rng.randrange(1, 5)))

    asked = [(i, name()) for i in range(120)] + [(500, None), (501, "..."), (502, "Unknown Name"), (503, "acme ACME acme")]
    companies = [(f"d{i}.example", f"c{i}", name(), None) for i in range(80)] + [("e.example", "e", None, 1), ("f.example", None, "!", 1)]

    def split(text):
        return {w.lower() for w in re.findall(r"[^\W_]+", text or "")}

    held = Counter(w for c in companies for w in split(c[2]))
    weight = {w: math.log(1 + sum(c[2] is not None for c in companies) / held.get(w, 1)) for _, n in asked for w in split(n)} | {
        w: math.log(1 + sum(c[2] is not None for c in companies) / n) for w, n in held.items()}
    want = {}
    for i, n in asked:
        for domain, _, other, _ in companies:
            either = split(n) | split(other)
            common = sum(weight[w] for w in split(n) & split(other))
            if common and (s := common / sum(weight[w] for w in either)) >= 0.5:
                want[i, domain] = s
    rejected = spark.createDataFrame([(i, n, None) for i, n in asked], "request_id long, name string, requested_domain string")
    got = {(r.request_id, r.domain): r.similarity for r in name_matches(rejected, spark.createDataFrame(companies, ACCEPTED)).collect()}
    clear = {k for k in got.keys() ^ want.keys() if abs((got.get(k) or want.get(k)) - 0.5) > 1e-9}
    assert not clear and len(want) > 300
    assert all(math.isclose(got[k], want[k]) for k in got.keys() & want.keys())


def test_matching_without_requests_or_companies(spark):
    rejected = spark.createDataFrame([(1, "Acme", "a.example")], "request_id long, name string, requested_domain string")
    none = spark.createDataFrame([], ACCEPTED)
    index = spark.createDataFrame([], "domain string, company_id string, is_alias boolean")
    assert domain_suggestions(rejected, none, index).count() == name_matches(rejected, none).count() == 0
