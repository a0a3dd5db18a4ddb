"""Operators on texts against brute-force versions over small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from deskflow.llm.decontamination import benchmark_overlap
from deskflow.llm.languages import identify, train
from deskflow.llm.licenses import scan_licenses, templates
from deskflow.llm.repeated_lines import CODE, CODE_LINES, CODE_WORDS, remove_repeated_lines
from deskflow.llm.repeated_text import remove_repeats
from deskflow.llm.simhash import golay_keys, links, near_duplicate_groups
from tests.llm.texts import Groups, documents, odd_rows, words


def shared_windows(text: str | None, items: list[tuple]) -> tuple[int, int, list[str]]:
    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))

    own, hit, found = split(text), set(), set()
    for item, item_text in items:
        w = split(item_text)
        for window in {tuple(w[i:i + 10]) for i in range(max(1, len(w) - 9))} if w else ():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found.add(item)
    return len(own), len(hit), sorted(str(i) for i in found if i is not None)


def test_benchmark_overlap_matches_all_windows(spark):
    rng = random.Random(1)
    passage = words(rng, 40)
    items = [(1, passage), (2, passage), (3, "Ka-lo, MI ne!"), (4, None), (5, "..."), (None, words(rng, 12)), (7, words(rng, 10)), (8, "saka")]
    rows = odd_rows(rng) + [(i, f"{words(rng, 5)}, {' '.join(passage.split()[i:i + 4 + i])}. {words(rng, 30)}") for i in range(25)]
    rows += [(50, "x ka lo mi ne"), (51, items[5][1]), (52, items[6][1].upper().replace("É", "é"))]
    got = benchmark_overlap(documents(spark, rows, "spans_of"), spark.createDataFrame(items, "item_id long, text string"))
    got = Counter((r.doc_id, r.spans_of, r.n_words, r.n_hit, tuple(r.item_ids)) for r in got.collect())
    assert got == Counter((i, "kept", n, h, tuple(f)) for i, t in rows for n, h, f in [shared_windows(t, items)])
    assert sum(k[3] > 0 for k in got) > 15


def test_columns_of_the_new_names_are_replaced(spark):
    docs = documents(spark, [(1, "ka lo")]).selectExpr("*", "'x' AS n_words", "'x' AS SPANS", "'x' AS item_ids", "'x' AS matches", "'x' AS kept")
    found = benchmark_overlap(docs, spark.createDataFrame([(7, "ka lo")], "item_id long, text string"))
    assert [r.asDict() for r in found.collect()] == [{"doc_id": 1, "kept": "x", "n_words": 2, "n_hit": 2, "spans": [(0, 2)], "item_ids": ["7"]}]


def test_benchmark_overlap_of_empty_tables(spark):
    docs, items = documents(spark, [(1, "ka lo")]), spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit) for r in benchmark_overlap(docs, items).collect()] == [(2, 0)]
    assert benchmark_overlap(docs.limit(0), items).count() == 0


def fingerprint(text: str | None) -> int:
    w = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64) if bits >> 63 else bits


def test_near_duplicate_groups_link_through_others(spark):
    rng = random.Random(2)
    base = words(rng, 400).split()
    rows = odd_rows(rng) + [(i, " ".join(base[:i] + ["new"] + base[i + 1:])) for i in range(0, 60, 2)] + [(100 + i, words(rng, 30)) for i in range(20)]
    got = near_duplicate_groups(documents(spark, rows, "component_id")).collect()
    prints = {(i, t): fingerprint(t) for i, t in rows}
    assert Counter((r.doc_id, r.fingerprint) for r in got) == Counter((i, prints[i, t]) for i, t in rows)
    groups = Groups(set(prints.values()))
    for a in prints.values():
        for b in prints.values():
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3:
                groups.link(a, b)
    least = {}
    for (i, _), p in prints.items():
        if i is not None:
            least[groups.root(p)] = min(i, least.get(groups.root(p), i))
    assert all(r.component_id == least.get(groups.root(r.fingerprint)) for r in got)
    assert len({r.component_id for r in got}) < len(rows) - 10


def test_golay_keys_meet_within_three_bits():
    rng = np.random.default_rng(3)
    a = rng.integers(0, 1 << 63, 5000).astype(np.uint64)
    b = a.copy()
    for _ in range(3):
        b ^= np.uint64(1) << rng.integers(0, 64, len(b)).astype(np.uint64)
    assert all(set(x) & set(y) for x, y in zip(golay_keys(a, False).tolist(), golay_keys(b, True).tolist()))


def test_keys_of_fingerprints_are_never_broadcast(spark):
    found = links(spark.range(5).select(F.col("id").alias("fingerprint")))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_groups_of_documents_are_never_broadcast(spark):
    rows = documents(spark, [(i, f"text {i % 3}") for i in range(9)], "component_id")
    plan = near_duplicate_groups(rows)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_links_refuse_distances_without_guarantee(spark):
    with pytest.raises(ValueError):
        links(spark.range(3).withColumnRenamed("id", "fingerprint"), max_bits=4)


def counts(lines: tuple, run: int, long: int) -> bool:
    n_words = len(" ".join(lines).split())
    if any(re.search(CODE, x) for x in lines):
        return len(lines) == CODE_LINES or len(lines) <= run and n_words >= CODE_WORDS
    return len(lines) == run or len(lines) < run and n_words >= long


def without_repeated_lines(rows: list[tuple], run: int, long: int) -> list[tuple]:
    seen, out = set(), []
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        lines = text.split("\n") if text is not None else []
        full = [(n, x.rstrip(" ")) for n, x in enumerate(lines) if x.strip(" ")]
        runs = [(tuple(x for _, x in full[n:n + k]), full[n][0], full[n + k - 1][0]) for k in range(1, CODE_LINES + 1) for n in range(len(full) - k + 1)]
        runs = [r for r in runs if counts(r[0], run, long)]
        gone = set()
        for content, first, last in sorted(runs, key=lambda r: r[1]):
            if content in seen:
                gone |= set(range(first, last + 1))
            seen.add(content)
        out.append((i, None if text is None else "\n".join(x for n, x in enumerate(lines) if n not in gone), len(lines), len(gone)))
    return out


@pytest.mark.parametrize("long", [50, 5])
def test_repeated_lines_keep_the_first_run(spark, long):
    rng = random.Random(4)
    pool = [words(rng, 3) for _ in range(9)] + ["", words(rng, 60), " ", "  ka = lo", f"ka({words(rng, 30)})"]
    rows = odd_rows(rng) + [(i, "\n".join(rng.choice(pool) for _ in range(rng.randrange(14)))) for i in range(60)]
    code = [f"    ka = {words(rng, 2)}" for _ in range(14)]
    rows += [(100 + i, "\n".join(code[:8 + i])) for i in range(6)]
    got = remove_repeated_lines(documents(spark, rows, "n_lines"), run_lines=3, line_words=long)
    want = without_repeated_lines(rows, 3, long)
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_removed) for r in got.collect()) == Counter(want)
    assert sum(w[3] for w in want) > 20


def test_repeated_passages_of_two_lines_and_sentences_go(spark):
    rng = random.Random(8)
    passage, sentence = f"{words(rng, 48)}\n{words(rng, 4)}", words(rng, 9)
    rows = [(i, f"{words(rng, 7)}\n{passage}\n{words(rng, 7)}\n{sentence}\n{words(rng, 7)}\nka\n{words(rng, 7)}") for i in range(3)]
    assert [r.n_removed for r in remove_repeated_lines(documents(spark, rows)).orderBy("doc_id").collect()] == [0, 3, 3]
    assert [r.n_removed for r in remove_repeated_lines(documents(spark, rows), line_words=50).orderBy("doc_id").collect()] == [0, 2, 2]


def test_programs_that_share_short_runs_stay_whole(spark):
    body = "    for i in range(0, n):\n        total += i\n    return total"
    rows = [(1, f"def first(n):\n    total = 0\n{body}"), (2, f"def second(n, total):\n{body}"), (3, "int f() {\n  if (x) {\n    y();\n  }\n}"), (4, "int g() {\n  if (z) {\n    y();\n  }\n}")]
    assert {r.doc_id: r.text for r in remove_repeated_lines(documents(spark, rows)).collect()} == dict(rows)


def test_a_very_common_line_goes_from_all_but_the_first_text(spark):
    rng, common = random.Random(31), "All rights to this page are reserved."
    rows = [(i, f"{words(rng, 9)}\n{common}\n{words(rng, 9)}") for i in range(2000)]
    got = {r.doc_id: r.text for r in remove_repeated_lines(documents(spark, rows)).collect()}
    assert got == {i: t if i == 0 else t.replace(common + "\n", "") for i, t in rows}


def without_repeats(rows: list[tuple], length: int) -> list[tuple]:
    seen, out = set(), []
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            if data[at:at + length] in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(data[at:at + length])
        out.append((i, len(data), bytes(b for b, g in zip(data, gone) if not g), len(re.findall(b"\1+", gone))))
    return out


@pytest.mark.parametrize("bucket_fragments", [50_000, 5])
def test_repeats_are_removed_byte_for_byte(spark, bucket_fragments):
    rng = random.Random(5)
    passage = words(rng, 60)
    rows = [(i, words(rng, rng.randrange(20)) + passage[rng.randrange(80):250 + rng.randrange(90)] + words(rng, 15)) for i in range(80)]
    rows += [(200, None), (201, ""), (202, "a" * 3000), (203, "a" * 99), (204, "ka " * 200), (205, "é" * 130), (206, rows[7][1])]
    got = remove_repeats(documents(spark, rows, "kept"), bucket_fragments=bucket_fragments).collect()
    assert Counter((r.doc_id, r.n_bytes, bytes(r.kept), len(r.removed)) for r in got) == Counter(without_repeats(rows, 100))


@pytest.mark.parametrize("bucket_fragments", [1, 50_000])
def test_repeated_rows_keep_what_the_first_one_keeps(spark, bucket_fragments):
    rng = random.Random(21)
    texts = [words(rng, 120) for _ in range(3)]
    periodic = "ka lo " * 60
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1] + texts[0]), (2, texts[1] + texts[0]), (3, periodic), (3, periodic), (None, texts[2]), (None, texts[2]), (4, texts[2])]
    got = Counter((r.doc_id, bytes(r.kept)) for r in remove_repeats(documents(spark, rows), bucket_fragments=bucket_fragments).collect())
    once = {(i, bytes(kept)) for i, _, kept, _ in without_repeats(list(dict.fromkeys(rows)), 100)}
    assert set(got) == once and got[1, texts[0].encode()] == got[None, texts[2].encode()] == 2 and got[4, b""] == 1


def test_repeats_of_an_empty_table(spark):
    assert remove_repeats(documents(spark, [(1, "x")]).limit(0)).count() == 0


def test_licenses_by_wording(spark):
    notices = dict(templates()[-5:])
    rows = [(1, f"{words(random.Random(6), 50)}\nLicensed under the Apache License, Version 2.0.\nend"), (2, "Copyright 2020 X\n\n" + notices["MIT"].replace("  ", " ")),
            (3, "ka lo\nThis work is licensed under CC BY-NC 4.0\nReleased under the MIT License"), (4, "the license of a driver"), (5, None), (6, ""), (7, "MIT")]
    got = {r.doc_id: (r.license, [x.license for x in r.licenses]) for r in scan_licenses(documents(spark, rows, "licenses")).collect()}
    assert got == {1: ("Apache-2.0", ["Apache-2.0"]), 2: ("MIT", ["MIT"]), 3: ("CC-BY-NC-4.0", ["CC-BY-NC-4.0", "MIT"]), 4: (None, []), 5: (None, []), 6: (None, []), 7: (None, [])}
    assert scan_licenses(documents(spark, rows), wordings=[]).where("license IS NOT NULL").count() == 0


def test_licenses_within_longer_texts(spark):
    rng, mit = random.Random(9), dict(templates()[-5:])["MIT"]
    paragraphs = mit.replace("conditions: The", "conditions:\n\nThe").replace("Software. THE", "Software.\n\nTHE")
    rows = [(1, "Copyright (c) 2020 Jane Doe. Licensed under the MIT License."), (2, f"{words(rng, 90)}\n\n{paragraphs}\n\n{words(rng, 400)}"), (3, words(rng, 300))]
    assert [r.license for r in scan_licenses(documents(spark, rows)).orderBy("doc_id").collect()] == ["MIT", "MIT", None]


def test_related_licenses_get_their_own_names(spark):
    gnu = """# This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as
# published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."""
    bsd = [w for i, w in templates() if i.startswith("BSD") and len(w) > 200]
    want = {"GPL-2.0": gnu.format("", 2), "GPL-3.0": gnu.format("", 3), "LGPL-3.0": gnu.format("Lesser ", 3), "AGPL-3.0": gnu.format("Affero ", 3),
            "BSD-2-Clause": bsd[0], "BSD-3-Clause": bsd[1]}
    rows = [(n, f"{words(random.Random(n), 60)}\n{text}\n{words(random.Random(n), 200)}") for n, text in enumerate(want.values())]
    assert [[x.license for x in r.licenses] for r in scan_licenses(documents(spark, rows)).orderBy("doc_id").collect()] == [[i] for i in want]


def test_short_statements_and_their_denial(spark):
    rows = {"# SPDX-License-Identifier: MIT": "MIT", "License: MIT": "MIT", "Licensed under the Apache License 2.0": "Apache-2.0", "MIT License": "MIT",
            "This software is not released under the MIT License.": None, "Not licensed under the MIT License": None, "We saw an MIT License plate today": None,
            "To the extent possible under law, Jane Doe has waived all copyright and related or neighboring rights to this work.": "CC0-1.0",
            """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as
            published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.""": "LGPL-2.1"}
    got = scan_licenses(documents(spark, list(enumerate(rows)))).orderBy("doc_id").collect()
    assert [r.license for r in got] == list(rows.values())


def dice(a: list[str], b: list[str]) -> float:
    a, b = set(zip(a, a[1:])), set(zip(b, b[1:]))
    return 2 * len(a & b) / (len(a) + len(b)) if a and b else 0.0


def test_licenses_match_a_comparison_with_every_template(spark):
    rng = random.Random(12)
    wordings = [(f"L{i}", words(rng, rng.choice([4, 9, 30]))) for i in range(12)]

    def noisy(text: str) -> str:
        return " ".join(rng.choice(["ka", w]) if rng.random() < 0.15 else w for w in text.split())

    rows = [(i, "\n".join(rng.choice([words(rng, 8), noisy(rng.choice(wordings)[1]), ""]) for _ in range(rng.randrange(1, 7)))) for i in range(150)]
    found = 0
    for r in scan_licenses(documents(spark, rows), wordings=wordings).collect():
        text = rows[r.doc_id][1]
        scores = {x.license: x.dice for x in r.licenses}
        for part in {text, *text.split("\n"), *re.split(r"\n\s*\n", text)}:
            best = max((dice(part.split(), w.split()), i) for i, w in wordings)
            assert best[0] < 0.8 or scores[best[1]] >= best[0] - 1e-9
        assert all(x.dice == pytest.approx(dice(x.excerpt.split(), dict(wordings)[x.license].split())) and x.dice >= 0.8 for x in r.licenses)
        found += len(scores)
    assert found > 50


def test_license_score_is_the_dice_coefficient(spark):
    row = scan_licenses(documents(spark, [(1, "a b c d e x")]), wordings=[("L", "a b c d e f"), ("M", "a b " * 40)], dice=0.5).first()
    assert row.licenses[0].dice == pytest.approx(2 * 4 / 10)


def test_languages_of_held_out_texts_and_mixed_spans(spark, sf01):
    table = spark.read.parquet(f"{sf01}/documents.parquet")
    held_out = F.col("doc_id") % 5 == 0
    model = train(table.where(~held_out))
    found = identify(table.where(held_out), model)
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    two = [r.text[:300] for r in table.where("lang IN ('en', 'fr') AND length(text) > 600").orderBy("lang", "doc_id").groupBy("lang").agg(F.first("text").alias("text")).orderBy("lang").collect()]
    rows = [(1, "\n".join(two)), (2, None), (3, ""), (4, "12 !?"), (5, "́")]
    got = {r.doc_id: r for r in identify(documents(spark, rows, "score"), model).collect()}
    assert [s.lang for s in got[1].lang_spans] == ["en", "fr"] and 0 < got[1].score < 1
    assert all((got[i].lang_pred, got[i].score, got[i].lang_spans) == ("und", 0.0, []) for i in (2, 3, 4, 5))


def test_no_languages_to_learn(spark):
    model = train(spark.createDataFrame([("ka", None), (None, "en")], "text string, lang string"))
    assert [r.lang_pred for r in identify(documents(spark, [(1, "ka lo")]), model).collect()] == ["und"]
