"""Each stage of the corpus pipeline by itself: odd rows, repeated rows, clashing columns, no rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.texts import words

# Columns beside the usual ones, named like those that the operators add.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(
    f"{c} string" for c in ("n_removed", "lang_pred", "score", "component_id", "fingerprint", "n_hit", "item_ids", "ids"))
LONG, ITEM = words(random.Random(41), 200), words(random.Random(42), 15)
TEXTS = [(1, None), (2, ""), (3, "12 !?"), (4, LONG), (5, LONG), (5, LONG), (6, f"{words(random.Random(43), 90)} {ITEM}"), (None, words(random.Random(44), 80))]
KEPT = [[4, 5, 5, 6, None], [1, 2, 3, 4, 6, None], [1, 3, 4, 6, None], [1, 2, 3, 4, 5, 5, None], [1, 2, 3, 4, 5, 5, 6, None]]


@pytest.mark.parametrize("stage", range(5))
def test_stage_keeps_the_right_rows(spark, tmp_path, stage):
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(i, t, "xx", None, len(t or ""), *["kept"] * 8) for i, t in TEXTS]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    run = corpus_pipeline.STAGES[stage][1]
    out = run(spark, docs, str(tmp_path))
    assert Counter(r.doc_id for r in out.select("doc_id").collect()) == Counter(KEPT[stage])
    assert stage == 4 or out.columns == docs.columns
    assert run(spark, docs.limit(0), str(tmp_path)).count() == 0
