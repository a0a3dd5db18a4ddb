"""Fill-in-the-middle forms against cuts made from a list of all units."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from deskflow.llm.infilling import fill_in_middle, restored, units
from tests.llm.texts import documents, odd_rows, words


def expected(doc_id, text: str | None) -> tuple:
    text = text or ""
    parts = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digits = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digits[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(parts) + 1) for x in h[:2])
    before, middle, after = "".join(parts[:a]), "".join(parts[a:b]), "".join(parts[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(parts), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(parts), "spm", len(before), len(middle), f"<S>{after}<P>{before}<M>{middle}"
    return len(parts), "psm", len(before), len(middle), f"<P>{before}<S>{after}<M>{middle}"


def test_cuts_and_restored_texts(spark):
    rng = random.Random(8)
    rows = odd_rows(rng) + [(i, words(rng, rng.randrange(40)) + rng.choice(["", "\n", "😀 é\r\n", "$1 \\ <", "<S", "a" * 300])) for i in range(300)]
    rows += [(1000, "ka <P> lo"), (1001, "<M>"), (1002, "x" * 9000), (1003, " " * 9000), (1004, "<P <S <M " * 90)]
    out = fill_in_middle(documents(spark, rows, "output")).withColumn("again", restored(F.col("output"), F.col("form")))
    got = Counter((r.doc_id, r.text, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.again) for r in out.collect())
    assert got == Counter((i, t, *expected(i, t), t or "") for i, t in rows)
    assert {"plain", "psm", "spm"} == {k[3] for k in got}


def test_units_of_exact_blocks(spark):
    sizes = [0, 1, 255, 256, 257, 512, 1000]
    rows = spark.createDataFrame([(n, "- a"[n % 2] * n if n % 2 == 0 else "é" * n) for n in sizes], "n long, text string")
    assert rows.where(units(F.col("text")) != F.col("n")).count() == 0


def test_infilling_of_an_empty_table(spark):
    assert fill_in_middle(documents(spark, [(1, "ka")]).limit(0)).collect() == []
