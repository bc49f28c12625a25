"""Conversations from reply trees.

Messages that answer each other form trees. Every path from a root to a leaf is
a possible conversation; paths are enumerated by self-joins that double the
distance covered each time, ranked by score, and the best of each tree formatted
with turn marks, together with the spans a model should learn from.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import stored

START, END = "<|turn|>", "<|end|>"
LEARNED_ROLE = "assistant"
_OPENING = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END) + r"\n", re.S)


def escape(text: str) -> str:
    """``text`` without control strings: every ``<|`` gets a backslash between its
    signs, and those that have some get one more, so that it can be taken back."""
    return _OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one text, and the spans (in code points) of the texts
    of assistant turns, which a loss mask covers."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        name = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
        head, body = f"{START}{name}\n", escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation, as they were."""
    name = lambda s: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(s))
    return [(name(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def paths(messages: DataFrame) -> DataFrame:
    """``tree, leaf, distance, node`` for every node on the path from each leaf up
    to its root. ``messages`` has ``tree, node, parent``; a message whose parent is
    null or absent is a root.

    Round i joins the table of ancestors 2^i steps up with itself. The paths then
    take these jumps from the longest to the shortest, so each node of a path is
    reached once, after as many joins as the depth has binary digits. Messages
    that answer each other in a circle, and those below them, are on no path."""
    nodes = stored(messages.select("tree", "node", "parent"), "messages")
    known = nodes.select("tree", F.col("node").alias("parent"))
    jumps = [stored(nodes.select("tree", "node", F.col("parent").alias("up"))
                    .join(known.withColumnRenamed("parent", "up"), ["tree", "up"], "left_semi")
                    .select("tree", "node", "up"), "jumps")]
    total = nodes.count()
    # No path is longer than the table, so what still has ancestors then runs in a circle.
    while 2 ** (len(jumps) - 1) <= total and not jumps[-1].isEmpty():
        last = jumps[-1]
        further = last.select("tree", F.col("node").alias("up"), F.col("up").alias("top"))
        jumps.append(stored(last.join(further, ["tree", "up"]).select("tree", "node", F.col("top").alias("up")), "jumps"))
    leaves = nodes.join(jumps[0].select("tree", F.col("up").alias("node")), ["tree", "node"], "left_anti")
    leaves = leaves.join(jumps[-1], ["tree", "node"], "left_anti")
    found = leaves.select("tree", F.col("node").alias("leaf"), F.lit(0).cast("long").alias("distance"), "node")
    for i in reversed(range(len(jumps) - 1)):
        more = found.join(jumps[i], ["tree", "node"]).select(
            "tree", "leaf", (F.col("distance") + 2 ** i).alias("distance"), F.col("up").alias("node"))
        # Written out each time: else every step would repeat all steps before it.
        found = stored(found.unionByName(more), "paths")
    return found


def conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``tree, leaf, branch, score, formatted, spans`` of the ``branches`` best
    paths of every tree. ``messages`` has one row per ``tree, node`` with
    ``parent, role, text, score``; a path scores the mean of its messages (null: 0),
    ties go to the smaller leaf. A repeated node counts once. Null roles and texts are empty. A conversation is
    one value and must fit a task."""
    rows = stored(messages.select("tree", "node", "parent", F.coalesce("role", F.lit("")).alias("role"),
                                  F.coalesce("text", F.lit("")).alias("text"),
                                  F.coalesce("score", F.lit(0.0)).alias("score"))
                  .dropDuplicates(["tree", "node"]), "messages")
    lines = stored(paths(rows), "paths")
    ranked = lines.join(rows.select("tree", "node", "score"), ["tree", "node"]).groupBy("tree", "leaf").agg(F.avg("score").alias("score"))
    order = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    chosen = ranked.withColumn("branch", F.row_number().over(order)).where(F.col("branch") <= branches)
    turns = F.sort_array(F.collect_list(F.struct((-F.col("distance")).alias("at"), "role", "text")))
    grouped = (lines.join(chosen, ["tree", "leaf"]).join(rows.drop("score", "parent"), ["tree", "node"])
               .groupBy("tree", "leaf", "branch", "score").agg(turns.alias("turns")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [format_turns([(t["role"], t["text"]) for t in turns.as_py()]) for turns in batch.column(4)]
            spans = pa.array([[{"start": a, "end": b} for a, b in s] for _, s in made],
                             pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array([f for f, _ in made], pa.string()), spans],
                                             ["tree", "leaf", "branch", "score", "formatted", "spans"])

    return grouped.mapInArrow(run, "tree long, leaf long, branch int, score double, formatted string, "
                                   "spans array<struct<start: long, end: long>>")


def as_chains(rows: DataFrame) -> DataFrame:
    """Messages of plain conversations (``conv_id, turn, role, text``): every row
    answers the one before it. Rows without a turn number come last; rows that
    share one follow each other by role and text. Rows without ``conv_id`` are left out."""
    place = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    numbered = rows.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").alias("tree"), F.row_number().over(place).cast("long").alias("node"), "role", "text")
    return numbered.select("tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text",
                           F.lit(0.0).alias("score"))


def read_back(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say, taken from them alone: ``conv_id, n_turns,
    turns_sha256, loss_chars, loss_sha256, formatted_chars``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        for batch in batches:
            rows = []
            for tree, text, spans in zip(*[c.to_pylist() for c in batch.columns]):
                turns = read_turns(text)
                learned = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                rows.append((tree, len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), digest(learned), len(text)))
            columns = list(zip(*rows)) or [()] * 6
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("tree", "formatted", "spans").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
