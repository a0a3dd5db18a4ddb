"""Reading the input tables, identifying rows, and walking Arrow batches in bounded pieces."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.sources.sinks import checkpoint

ROW_KEY = ("_file_key", "_row_index")


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def with_row_key(table: DataFrame) -> DataFrame:
    """``table`` with two columns that identify each stored row, repeated rows included.

    The key is the row's place in its Parquet file, so it is the same in every scan, also after
    executors were lost. A frame that isn't a plain scan is written once first.
    """
    try:
        place = table.metadataColumn("_metadata")
        keyed = table.select("*", F.xxhash64(place["file_path"]).alias(ROW_KEY[0]), place["row_index"].alias(ROW_KEY[1]))
        keyed.schema
        return keyed
    except AnalysisException:
        return with_row_key(checkpoint(table))


def pieces(batches: Iterator[pa.RecordBatch], text: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of the batches that hold about ``most_bytes`` of text each; a longer text comes
    alone and whole. Bounds the memory of array work on a slice."""
    for batch in batches:
        sizes = batch.column(text).nbytes if batch.num_rows else 0
        if sizes <= most_bytes:
            if batch.num_rows:
                yield batch
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
        start = total = 0
        for i, n in enumerate(lengths):
            if total and total + n > most_bytes:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += n
        yield batch.slice(start)
