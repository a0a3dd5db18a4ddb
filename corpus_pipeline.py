"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, sf_dir)``: the documents that the stage before it kept, read from
Parquet, and the folder with the other tables. All but the last return the columns of ``documents``.
``run`` applies them in order.

A table may hold null ids or texts, repeated rows and columns beside the usual ones; empty tables
give empty results. Rows are told apart by their place in storage, not by ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.llm.decontamination import benchmark_overlap
from deskflow.llm.languages import UNKNOWN, identify, train
from deskflow.llm.repeated_lines import remove_repeated_lines
from deskflow.llm.rows import ROW_KEY, read, with_row_key
from deskflow.llm.sentencepieces import encode_texts, read_model
from deskflow.llm.simhash import near_duplicate_groups
from deskflow.sources.sinks import write_work_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a language: null ones and those without letters. The others keep their
    declared language or, where it is missing, get the predicted one. Languages are learned from the
    documents that declare one; if none does, texts with letters stay as they are."""
    model = train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(docs, model, keep_text=True).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*[f"`{c}`" for c in docs.columns])


def remove_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete runs of lines that an earlier document holds, and documents of which nothing is left."""
    left = remove_repeated_lines(docs)
    changed = F.col("n_removed") > 0
    left = left.where(~changed | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars"))).select(*[f"`{c}`" for c in docs.columns])


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates. Of rows with one id
    the first in storage stays, and null ids come last. Texts without words form one group."""
    rows = with_row_key(docs)
    place = F.struct(F.col("doc_id").isNull().alias("a"), F.col("doc_id").alias("b"), *ROW_KEY)
    groups = near_duplicate_groups(rows.select(place.alias("place"), "text"), id_col="place")
    copies = groups.where("place != component_id").select(*[F.col(f"place.{k}").alias(k) for k in ROW_KEY])
    return rows.join(copies, list(ROW_KEY), "left_anti").select(*[f"`{c}`" for c in docs.columns])


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a span of words with a benchmark item."""
    rows = with_row_key(docs)
    hit = benchmark_overlap(rows.select(*ROW_KEY, "text"), read(spark, sf_dir, "benchmark")).where("n_hit > 0")
    return rows.join(hit.select(*ROW_KEY), list(ROW_KEY), "left_anti").select(*[f"`{c}`" for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text; adds the token ids, their places in the text and the decoded text."""
    return encode_texts(docs, read_model())


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", remove_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_contaminated),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each to the written result of the one before."""
    docs, before = read(spark, sf_dir, "documents"), None
    for _, stage in STAGES:
        table = write_work_table(stage(spark, docs, sf_dir))
        if before:
            before.drop()
        docs, before = table.frame, table
    return docs
