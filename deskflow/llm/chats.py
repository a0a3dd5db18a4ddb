"""Repair of role sequences in conversations at the least cost, and rendering for training.

A legal conversation is an optional system turn and then user and assistant turns in alternation,
ending with the assistant. Each turn of the input is kept, merged into the turn before it, given
another role, or preceded by an empty turn. Dynamic programming over the automaton of legal
sequences finds the cheapest choice for the whole conversation.

Conversations may be of any length. Those longer than a block are cut into blocks of equal numbers of
turns. What a block costs for each state before and after it is a small matrix; combining these finds
the best state at each cut, and then every block is repaired by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from deskflow.llm.rows import read
from deskflow.sources.sinks import checkpoint

ROLES = ("system", "user", "assistant")
START = len(ROLES)  # the state before the first turn; other states are the last turn's role
FOLLOWS = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
MERGE, INSERT, RELABEL, NAME = 1, 2, 3, 1  # NAME: give a role to a turn that has none of the three
BLOCK_TURNS = 4096
_NEVER = 1 << 40
_MARK = re.compile(r"<\|(?=im_start\||im_end\|)")


def _steps(role: int | None) -> list[list[tuple[int, tuple[int, ...], bool]]]:
    """For each state, the ways to take in a turn: cost, new roles with the turn's own last, and
    whether it joins the turn before it."""
    out = []
    for state in range(START + 1):
        ways = []
        for to in range(START):
            cost = 0 if role == to else NAME if role is None else RELABEL
            if to in FOLLOWS[state]:
                ways.append((cost, (to,), False))
            ways += [(cost + INSERT, (between, to), False) for between in FOLLOWS[state] if to in FOLLOWS[between]]
            if to == state:
                ways.append((cost + MERGE, (to,), True))
        out.append(sorted(ways, key=lambda w: (w[0], not w[2], w[1])))
    return out


STEPS = {role: _steps(role) for role in (*range(START), None)}
# Cost and roles of the turns to add at the end; a conversation without turns needs none.
ENDS = {START: (0, ()), 0: (2 * INSERT, (1, 2)), 1: (INSERT, (2,)), 2: (0, ())}


def _forward(roles: list[int | None], start: int) -> tuple[list[int], list[list[tuple]]]:
    """Least cost of each state after the turns, and for each turn and state the state before it and
    the way taken."""
    cost = [0 if s == start else _NEVER for s in range(START + 1)]
    back = []
    for role in roles:
        now, ways = [_NEVER] * (START + 1), [()] * (START + 1)
        for state, options in enumerate(STEPS[role]):
            if cost[state] < _NEVER:
                for way in options:
                    if cost[state] + way[0] < now[way[1][-1]]:
                        now[way[1][-1]], ways[way[1][-1]] = cost[state] + way[0], (state, way)
        cost = now
        back.append(ways)
    return cost, back


def block_costs(roles: list[int | None]) -> list[int]:
    """Least cost of the turns from each state (rows) to each state (columns), row by row."""
    return [c for start in range(START + 1) for c in _forward(roles, start)[0]]


def states_at_cuts(blocks: list[list[int]]) -> list[int]:
    """Best state before each block of one conversation and after the last."""
    cost, back = np.array([_NEVER] * START + [0]), []
    for block in blocks:
        through = cost[:, None] + np.array(block).reshape(START + 1, START + 1)
        back.append(through.argmin(axis=0))
        cost = np.minimum(through.min(axis=0), _NEVER)
    states = [int((cost + [ENDS[s][0] for s in range(START + 1)]).argmin())]
    for ways in reversed(back):
        states.append(int(ways[states[-1]]))
    return states[::-1]


def repair(turns: list[tuple[int | None, str]], start: int = START, end: int | None = None) -> tuple[int, bool, list[tuple[int, str]]]:
    """Repair turns (role number or None, text) that begin in state ``start``. With ``end`` they are
    followed by others and leave that state behind; without it they are brought to a legal end.

    Returns the cost, whether the first turn continues the one before these, and the legal turns.
    Texts of merged turns are joined by an empty line.
    """
    cost, back = _forward([r for r, _ in turns], start)
    state = end if end is not None else min(range(START + 1), key=lambda s: cost[s] + ENDS[s][0])
    total, tail = cost[state], [(r, "") for r in ENDS[state][1]] if end is None else []
    total += ENDS[state][0] if end is None else 0
    ways = []
    for step in reversed(back):
        state, way = step[state]
        ways.append(way)
    out: list[tuple[int, list[str]]] = []
    for (_, text), (_, roles, joins) in zip(turns, reversed(ways)):
        if joins and out:
            out[-1][1].append(text)
        else:
            out += [(r, [""]) for r in roles[:-1]] + [(roles[-1], [text])]
    return total, bool(ways) and ways[-1][2], [(r, "\n\n".join(t)) for r, t in out] + tail


def render(turns: list[tuple[int, str]], continues: bool, first: bool, last: bool) -> str:
    """The turns in chat markup. Parts of one conversation, put end to end, give the whole. A mark in a
    text gets a space after its first character, so that no text can open or close a turn."""
    parts = []
    for i, (role, text) in enumerate(turns):
        text = _MARK.sub("< |", text)
        if i == 0 and continues:
            parts.append("\n\n" + text)
        else:
            parts.append(("" if i == 0 and first else "<|im_end|>\n") + f"<|im_start|>{ROLES[role]}\n{text}")
    return "".join(parts) + ("<|im_end|>\n" if last and turns else "")


def _blocks(key: str, schema: StructType):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for turns, states, first, last in zip(*[batch.column(c).to_pylist() for c in ("turns", "states", "first", "last")]):
                turns = [(ROLES.index(t["role"]) if t["role"] in ROLES else None, t["text"]) for t in turns]
                start, end = states or (START, None)
                cost, continues, legal = repair(turns, start, None if last else end)
                rows.append((cost, continues, [{"role": ROLES[r], "text": t} for r, t in legal], render(legal, continues, first, last)))
            cost, continues, legal, text = zip(*rows) if rows else ((), (), (), ())
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch.column(key), batch.column("part"), pa.array(cost, pa.int64()), pa.array(continues, pa.bool_()),
                                              pa.array(legal, kind), pa.array(text, pa.string())], names=schema.names)

    return blocks


def format_chats(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text", block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Repair and render every conversation.

    Returns ``id_col``, ``part``, ``cost`` of the repair, ``continues`` (the part's first turn goes on
    from the part before), ``messages`` (role and text) and ``rendered``. A conversation of up to
    ``block_turns`` turns is one row, part 0. A longer one has a row for every ``block_turns`` turns,
    whose ``rendered`` texts follow each other.

    Turns are ordered by number; a null number comes first, and equal numbers are ordered by role
    and text. Rows repeated in all four columns are one turn delivered twice and count once. Roles
    are read without regard to case and outer spaces; other or null roles count as unnamed. A null
    text is empty. Turns without a conversation id form one conversation of their own. Other columns
    are ignored.
    """
    spark = conversations.sparkSession
    turns = conversations.select(F.col(id_col).alias("conv"), F.col(turn_col).alias("turn"), F.lower(F.trim(role_col)).alias("role"), F.coalesce(text_col, F.lit("")).alias("text")).distinct()
    order = ["conv", "turn", "role", "text"]
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = checkpoint(turns.repartitionByRange(width, *order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()))

    # A turn's number in a long conversation is its place in its partition and the turns in those before.
    stripe = F.shiftright("place", 33)  # the partition's number
    starts = placed.groupBy("conv", stripe.alias("stripe_")).agg(F.min("place").alias("start"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("conv")
    before = F.sum("n").over(whole.orderBy("stripe_")) - F.col("n")
    starts = starts.select(F.col("conv").alias("conv_"), "stripe_", (F.col("start") - before).alias("zero"), F.sum("n").over(whole).alias("n_turns"))
    starts = starts.where(F.col("n_turns") > block_turns).drop("n_turns")
    placed = placed.join(starts, placed["conv"].eqNullSafe(starts["conv_"]) & (stripe == starts["stripe_"]), "left")
    placed = placed.select("conv", "role", "text", "place", F.col("zero").isNotNull().alias("long"), F.coalesce(F.floor((F.col("place") - F.col("zero")) / block_turns), F.lit(0)).alias("part"))

    # The costs of long conversations' blocks, and the states at the cuts.
    costs = F.arrow_udf(lambda lists: pa.array([block_costs([ROLES.index(r) if r in ROLES else None for r in x.as_py()]) for x in lists], pa.list_(pa.int64())), "array<bigint>")
    cuts = F.arrow_udf(lambda lists: pa.array([states_at_cuts(x.as_py()) for x in lists], pa.list_(pa.int32())), "array<int>")
    roles = F.transform(F.array_sort(F.collect_list(F.struct("place", F.coalesce("role", F.lit("")).alias("role")))), lambda x: x["role"])
    pieces = placed.where("long").groupBy("conv", "part").agg(roles.alias("roles")).select("conv", "part", costs("roles").alias("costs"))
    joined = pieces.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("part", "costs"))).alias("blocks"))
    joined = joined.withColumn("cuts", cuts(F.col("blocks.costs")))
    states = joined.select(F.col("conv").alias("conv_"), F.posexplode("blocks.part").alias("i", "part_"), "cuts", F.size("blocks").alias("n"))
    states = states.select("conv_", "part_", F.expr("array(cuts[i], cuts[i + 1])").alias("states"), (F.col("i") == 0).alias("first"), (F.col("i") == F.col("n") - 1).alias("last"))

    listed = F.transform(F.array_sort(F.collect_list(F.struct("place", "role", "text"))), lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text")))
    groups = placed.groupBy("conv", "part").agg(listed.alias("turns"))
    groups = groups.join(states, groups["conv"].eqNullSafe(states["conv_"]) & (groups["part"] == states["part_"]), "left")
    groups = groups.select(F.col("conv").alias(id_col), "part", "turns", "states", F.coalesce("first", F.lit(True)).alias("first"), F.coalesce("last", F.lit(True)).alias("last"))
    schema = StructType([StructField(id_col, groups.schema[id_col].dataType), *StructType.fromDDL(
        "part bigint, cost bigint, continues boolean, messages array<struct<role:string,text:string>>, rendered string")])
    return groups.mapInArrow(_blocks(id_col, schema), schema)


def conversation_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation, repaired and rendered."""
    return format_chats(read(spark, tables_dir, "conversations"))
