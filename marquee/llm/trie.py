"""Prefix trie of conversations, with subtree totals by parallel tree contraction.

Conversations that begin with the same turns share a path of the trie. A node is
known by a rolling digest of all turns up to it, so paths never have to be
compared turn by turn. Totals over subtrees take as many rounds of joins as the
logarithm of the trie's size, however deep it is: each round rakes all leaves into
their parents and splices out a third or so of the nodes with one child. Spliced
nodes are put back in reverse order, each with its child's total.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import stored

PRIME = (1 << 127) - 1
BASE = int.from_bytes(hashlib.sha256(b"conversation prefix").digest()[:15])
ROOT = bytes(16)


def turn_value(role: str, text: str) -> int:
    """A turn as a number; the length keeps role and text apart."""
    return int.from_bytes(hashlib.sha256(f"{len(role)} {role}{text}".encode()).digest()[:15])


def extend(before: int, turns: int, count: int) -> int:
    """The digest of a prefix followed by ``count`` turns whose own digest is ``turns``."""
    return (before * pow(BASE, count, PRIME) + turns) % PRIME


def prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, before, node, chars`` for every turn: digests of the turns
    before it and up to it, and its text's length. Null turn numbers come first,
    equal ones go by role and text, null roles and texts are empty.

    Turns are spread over tasks by range, so a long conversation lies in several.
    Each task digests its stretch; what comes before the first conversation of a
    task is then added from one summary row per task."""
    fields = ["part", "opening", "conv_id", "depth", "before", "node", "chars"]
    schema = "part int, opening boolean, conv_id long, depth long, before binary, node binary, chars long"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, opening, current, depth, node = TaskContext.get().partitionId(), True, None, 0, 0
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*[batch.column(n).to_pylist() for n in ("conv_id", "role", "text")]):
                if conv_id != current:
                    opening, current, depth, node = current is None, conv_id, 0, 0
                before, depth = node, depth + 1
                node = extend(before, turn_value(role, text), 1)
                rows.append((part, opening, conv_id, depth, before.to_bytes(16), node.to_bytes(16), len(text)))
            yield pa.RecordBatch.from_pylist([dict(zip(fields, r)) for r in rows], pa_schema)

    pa_schema = pa.schema([("part", pa.int32()), ("opening", pa.bool_()), ("conv_id", pa.int64()), ("depth", pa.int64()),
                           ("before", pa.binary()), ("node", pa.binary()), ("chars", pa.int64())])
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    found = stored(ordered.mapInArrow(digest, schema), "turn-digests")

    # One row per task: its first and last conversation and where the last one stands.
    ends = found.groupBy("part").agg(F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "depth", "node")).alias("last"))
    carried, last = {}, None
    for row in ends.orderBy("part").collect():
        depth, node = row["last"]["depth"], int.from_bytes(row["last"]["node"])
        if last and last[0] == row["first"]:
            carried[row["part"]] = last[1:]
            if row["last"]["conv_id"] == row["first"]:
                depth, node = depth + last[1], extend(last[2], node, depth)
        last = row["last"]["conv_id"], depth, node
    if not carried:
        return found.drop("part", "opening")

    def continued(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for r in rows:
                depth, node = carried[r["part"]]
                r["before"] = extend(node, int.from_bytes(r["before"]), r["depth"] - 1).to_bytes(16)
                r["node"] = extend(node, int.from_bytes(r["node"]), r["depth"]).to_bytes(16)
                r["depth"] += depth
            yield pa.RecordBatch.from_pylist(rows, pa_schema)

    later = F.col("opening") & F.col("part").isin(list(carried))
    return found.where(~later).union(found.where(later).mapInArrow(continued, schema)).drop("part", "opening")


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and, for each column in ``values``, its sum over the node's subtree.
    ``tree`` has ``node, parent`` (null for a root) and whole numbers to add up.

    Between rounds a node holds ``v_``: its own value with all raked subtrees, and
    ``e_``: the values of nodes spliced out between it and its present parent."""
    held, above, gone = ([f"{p}_{c}" for c in values] for p in "veg")
    zero = F.lit(0).cast("long")
    active = tree.select("node", "parent", *[F.col(c).cast("long").alias(v) for c, v in zip(values, held)], *[zero.alias(e) for e in above])
    rounds: list[DataFrame] = []
    while True:
        # Of neighbours only the one with the largest number of this round may be spliced.
        draw = lambda c: F.xxhash64(c, F.lit(len(rounds)))
        children = active.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("children"), F.max("node").alias("child"))
        known = active.join(children, "node", "left")
        spliced = F.coalesce((F.col("children") == 1) & F.col("parent").isNotNull() & (draw("node") > draw("parent"))
                             & (draw("node") > draw("child")), F.lit(False))
        known = known.withColumn("spliced", spliced)
        out = known.where("spliced").select(F.col("node").alias("parent"), F.col("parent").alias("grandparent"),
                                            *[F.col(v).alias(g) for v, g in zip(held, gone)], *[F.col(e).alias(f"above_{g}") for e, g in zip(above, gone)])
        moved = F.col("grandparent").isNotNull()
        step = known.where("NOT spliced").join(out, "parent", "left").select(
            "node", F.when(moved, F.col("grandparent")).otherwise(F.col("parent")).alias("parent"), *held,
            *[(F.col(e) + F.when(moved, F.col(g) + F.col(f"above_{g}")).otherwise(0)).alias(e) for e, g in zip(above, gone)],
            (F.col("children").isNull() & ~moved).alias("raked"),
            # The node spliced out above this one, and what its total exceeds this one's by.
            F.when(moved, F.col("parent")).alias("removed"), *[(F.col(e) + F.col(g)).alias(g) for e, g in zip(above, gone)])
        step = stored(step, "contracted")
        rounds.append(step)
        rest = step.where("NOT raked")
        if rest.isEmpty():
            break
        raked = step.where("raked").groupBy(F.col("parent").alias("node")).agg(*[F.sum(F.col(v) + F.col(e)).alias(f"raked_{v}") for v, e in zip(held, above)])
        active = rest.join(raked, "node", "left").select("node", "parent", *[(F.col(v) + F.coalesce(f"raked_{v}", zero)).alias(v) for v in held], *above)

    finished = [step.where("raked").select("node", *[F.col(v).alias(c) for v, c in zip(held, values)]) for step in rounds]
    for step in reversed(rounds):
        back = step.where("removed IS NOT NULL").select("node", "removed", *gone)
        if not back.isEmpty():
            totals = back.join(reduce(DataFrame.union, finished), "node")
            finished.append(stored(totals.select(F.col("removed").alias("node"), *[(F.col(c) + F.col(g)).alias(c) for c, g in zip(values, gone)]), "restored"))
    return reduce(DataFrame.union, finished)


def ends_digest(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256`` from ``node, conv_id``: SHA-256 of each node's decimal
    ids, ascending and joined by commas. Ids stream past in order; none are kept."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        row = lambda: pa.RecordBatch.from_pydict({"node": [current], "ends_sha256": [digest.hexdigest()]})
        for batch in batches:
            for node, conv_id in zip(*[c.to_pylist() for c in batch.columns]):
                if node == current:
                    digest.update(f",{conv_id}".encode())
                else:
                    if current is not None:
                        yield row()
                    current, digest = node, hashlib.sha256(str(conv_id).encode())
        if current is not None:
            yield row()

    ordered = ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    return ordered.mapInArrow(run, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one at depth 0:
    ``conv_id`` (the smallest member), ``depth, parent_conv_id, n_convs, n_children,
    n_leaves, saved_tokens, ends_sha256``.

    ``turns`` has ``conv_id, turn, role, text``. ``conversations`` lists all
    ``conv_id``, also those without turns; by default those of ``turns``. A node's
    members are the conversations that start with it. ``saved_tokens`` sums over its
    subtree what storing each text once saves, in code points. Without any
    conversation there are no nodes."""
    paths = prefixes(turns)
    ids = (turns if conversations is None else conversations).where("conv_id IS NOT NULL").select("conv_id").distinct()
    root = F.lit(ROOT)
    top = (ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
           .select(root.alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("saved")))
    below = paths.groupBy("node", "depth").agg(F.first("before").alias("parent"), F.min("conv_id").alias("conv_id"),
                                               F.count(F.lit(1)).alias("n_convs"), F.first("chars").alias("chars"))
    nodes = stored(top.union(below.select("node", "parent", "depth", "conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))), "trie")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    tree = stored(nodes.join(children, "node", "left").select(
        "node", "parent", "depth", "conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "saved", F.col("n_children").isNull().cast("long").alias("leaf")), "trie")
    totals = subtree_totals(tree.select("node", "parent", "leaf", "saved"), ["leaf", "saved"]).select(
        "node", F.col("leaf").alias("n_leaves"), F.col("saved").alias("saved_tokens"))
    last = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = ends_digest(ids.join(last, "conv_id", "left").select(F.coalesce("node", root).alias("node"), "conv_id"))
    parents = tree.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (tree.drop("saved").join(totals, "node").join(ends, "node", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
