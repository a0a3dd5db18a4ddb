"""Connected components of large graphs by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.sources.sinks import WorkTable, write_work_table


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them. ``edges`` point from the
    larger to the smaller node."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, u: str = "u", v: str = "v") -> DataFrame:
    """``(node, component)`` for every node with an edge to another one; ``component`` is the
    smallest node of its component.

    Each round is one large-star and one small-star step (Kiveris et al., 2014), so the number
    of rounds grows with the logarithm of the graph's size, not with its diameter. Steps are
    grouped minimums and joins: no node's neighbours meet in one task, and a node with very
    many of them is split by Spark's skew join. Rows with a null end and self-links are
    ignored. A round's table replaces that of the round before.
    """
    e = edges.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v"), F.col(u).isNotNull().alias("_a"),
                     F.col(v).isNotNull().alias("_b")).where("_a AND _b AND u != v").select("u", "v")
    state: WorkTable = write_work_table(e.distinct())
    mark = _mark(state.frame)
    while mark[0]:
        after = write_work_table(_small_star(_large_star(state.frame)))
        now = _mark(after.frame)
        state.drop()
        state = after
        if now == mark:
            break
        mark = now
    roots = state.frame.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return state.frame.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _mark(edges: DataFrame) -> tuple:
    """Number and checksums of the edges; two rounds with equal marks hold the same edges."""
    h = F.xxhash64("u", "v")
    row = edges.agg(F.count(F.lit(1)), F.sum(h.cast("decimal(20,0)")), F.bit_xor(h)).first()
    return row[0], row[1], row[2]
