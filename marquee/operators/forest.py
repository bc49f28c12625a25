"""Random forests of fully grown regression trees.

Features are cut into at most ``BINS`` bins. While a node holds more rows than a task
should get, tasks only count its rows by bin, and the best cut follows from the sums.
Below that, the rows of each node are gathered and one task grows the whole subtree;
so many small nodes never need a pass over the data each. Rows to be predicted travel
along and leave with the mean of their leaf, so no model has to fit a machine.

Labels are summed as whole numbers, which makes the trees independent of how rows are
partitioned. A tree cut off at a depth is the tree grown to that depth: one fit gives
the predictions for several maximum depths.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import scratch_path

BINS = 128
# Rows from which the bins are chosen, by a hash of their id.
BIN_ROWS = 16_384
# Distinct rows of one node that a task may get.
TASK_ROWS = 1_000_000
# Training rows that a task deals out to the trees.
DEALT_ROWS = 20_000
# Chance that a row is drawn at most 0, 1, 2... times in a bootstrap sample.
DRAWN = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


@dataclass(frozen=True)
class Forest:
    predictions: DataFrame        # id, predictions: one per depth
    nodes: dict[int, int]         # nodes of all trees per depth, leaves included
    importances: np.ndarray       # decrease of squared error per feature, adding up to 1


@dataclass
class Node:
    """A node whose rows were counted, not gathered; ``cut`` is (feature, bin, left, right)."""
    depth: int
    means: tuple[int, ...]        # of its ancestors, from the root
    open: bool = True
    cut: tuple[int, int, int, int] | None = None


def draws(ids: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often each row is drawn into the tree's bootstrap sample."""
    x = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64((seed * 1_000_003 + tree) * 0xD1342543DE82EF95 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ x >> np.uint64(shift)) * np.uint64(factor)
    return np.searchsorted(DRAWN, ((x ^ x >> np.uint64(31)) >> np.uint64(11)) * 2.0**-53, "right")


def gain(left_n: np.ndarray, left_sum: np.ndarray, n: np.ndarray, total: np.ndarray, min_leaf: int) -> np.ndarray:
    """By how much a cut lowers the squared error; -1 if a side is too small or nothing is gained."""
    right_n, whole = n - left_n, total * total / n
    allowed = (left_n >= min_leaf) & (right_n >= min_leaf)
    found = left_sum ** 2 / np.maximum(left_n, 1) + (total - left_sum) ** 2 / np.maximum(right_n, 1) - whole
    return np.where(allowed & (found > 1e-14 * whole), found, -1.0)


def best_cuts(node: np.ndarray, bins: np.ndarray, n: np.ndarray, total: np.ndarray, node_n: np.ndarray,
              node_total: np.ndarray, widths: Sequence[int], min_leaf: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gain, feature and last bin on the left of the best cut of every node. Rows belong
    to ``node``, were drawn ``n`` times and have labels that add up to ``total``."""
    count = len(node_n)
    best, feature, last = np.full(count, -1.0), np.zeros(count, np.int64), np.zeros(count, np.int64)
    low = (1 << 32) - 1
    for f, width in enumerate(widths):
        key = node * width + bins[f]
        if count * width <= 4 * len(node):
            left_n = np.bincount(key, n, count * width).reshape(count, width).cumsum(1)
            left_sum = np.bincount(key, total, count * width).reshape(count, width).cumsum(1)
            found = gain(left_n, left_sum, node_n[:, None], node_total[:, None], min_leaf)
            at = found.argmax(1)
            found = found[np.arange(count), at]
        else:
            # More bins than rows: sort the rows instead.
            packed = np.sort(key << 32 | np.arange(len(key)))
            row, key = packed & low, packed >> 32
            ends = np.flatnonzero(np.append(key[1:] != key[:-1], True))
            owner = key[ends] // width
            left_n, left_sum = n[row].cumsum()[ends], total[row].cumsum()[ends]
            left_n -= (np.cumsum(node_n) - node_n)[owner]
            left_sum -= (np.cumsum(node_total) - node_total)[owner]
            each = gain(left_n, left_sum, node_n[owner], node_total[owner], min_leaf)
            found = np.maximum.reduceat(each, np.searchsorted(owner, np.arange(count)))
            top = np.flatnonzero(each == found[owner])[::-1]
            at = np.zeros(count, np.int64)
            at[owner[top]] = key[ends][top] % width    # the first of equal cuts is written last
        better = found > best
        best[better], feature[better], last[better] = found[better], f, at[better]
    return best, feature, last


def grow(bins: np.ndarray, n: np.ndarray, total: np.ndarray, guests: np.ndarray, widths: Sequence[int], start: Node,
         depths: Sequence[int], min_leaf: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one subtree from all its rows: the mean that each of ``guests`` (bins of rows
    to predict) has per depth, nodes per depth, and gain per feature."""
    node, place, here = np.zeros(len(n), np.int64), np.zeros(guests.shape[1], np.int64), np.arange(guests.shape[1])
    means = np.empty((len(depths), guests.shape[1]), np.int64)
    for i, d in enumerate(depths):
        means[i] = start.means[d] if d < start.depth else 0
    nodes, gains, count, depth = np.zeros(len(depths), np.int64), np.zeros(len(widths)), 1, start.depth
    while count:
        node_n, node_total = np.bincount(node, n, count), np.bincount(node, total, count)
        reached = np.array([d >= depth for d in depths])
        nodes[reached] += count
        means[np.ix_(reached, here)] = np.rint(node_total / node_n).astype(np.int64)[place]
        if depth >= max(depths):
            break
        best, feature, last = best_cuts(node, bins, n, total, node_n, node_total, widths, min_leaf)
        cut = best > 0
        gains += np.bincount(feature[cut], best[cut], len(widths))
        child = 2 * (np.cumsum(cut) - 1)
        stays, goes = cut[node], cut[place]
        bins, n, total, node, here, place = bins[:, stays], n[stays], total[stays], node[stays], here[goes], place[goes]
        node, place = (child[at] + (some[feature[at], rows] > last[at])
                       for at, some, rows in ((node, bins, np.arange(len(node))), (place, guests, here)))
        count, depth = 2 * int(cut.sum()), depth + 1
    return means, nodes, gains


def leaves(tree: list[Node], bins: np.ndarray) -> np.ndarray:
    """The node of ``tree`` without a cut that each row falls into."""
    at = np.zeros(bins.shape[1], np.int64)
    for k, node in enumerate(tree):    # children stand behind their parent
        if node.cut:
            f, last, left, right = node.cut
            rows = np.flatnonzero(at == k)
            at[rows] = np.where(bins[f, rows] <= last, left, right)
    return at


def fit(rows: DataFrame, trees: int, depths: Sequence[int], min_leaf: int = 1, seed: int = 42,
        task_rows: int = TASK_ROWS) -> Forest:
    """Fit on the rows of ``id, label, features, trains, scored`` that train, and predict
    those that are scored, for each maximum depth. All features are tried at each cut."""
    spark, depths = rows.sparkSession, tuple(depths)
    train = rows.where("trains")
    size, low, high = train.agg(F.count(F.lit(1)), F.min("label"), F.max("label")).first()
    if not size:
        raise ValueError("a forest needs rows to train on")
    some = np.array([r[0] for r in train.orderBy(F.xxhash64("id"), "id").limit(BIN_ROWS).select("features").collect()])
    cuts = [thresholds(column) for column in some.T]
    widths = [len(c) + 1 for c in cuts]
    starts = np.cumsum([0, *widths])
    # Labels as whole numbers whose sums a double still holds exactly.
    unit = max(high - low, 1e-300) * 2.0 ** (math.ceil(math.log2(size + 1)) + 4 - 52)
    tops = [[Node(0, (), size * (1 - DRAWN[0]) > task_rows)] for _ in range(trees)]

    def binned(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        values = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)
        bins = np.array([np.searchsorted(c, v) for c, v in zip(cuts, values.T)], np.uint8)
        ids, label = batch.column("id").to_numpy(), batch.column("label").to_numpy(zero_copy_only=False)
        return ids, np.rint((label - low) / unit), bins, *(batch.column(c).to_numpy(zero_copy_only=False) for c in ("trains", "scored"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            ids, label, bins, *_ = binned(batch)
            for t, tree in enumerate(tops):
                if not any(node.open for node in tree):
                    continue
                n, at = draws(ids, t, seed), leaves(tree, bins)
                for k in (k for k, node in enumerate(tree) if node.open):
                    own = np.flatnonzero((at == k) & (n > 0))
                    held = sums.setdefault(t << 32 | k, np.zeros((3, starts[-1])))
                    for f, width in enumerate(widths):
                        for row, weight in zip(held, (n[own], n[own] * label[own], np.ones(len(own)))):
                            row[starts[f]:starts[f + 1]] += np.bincount(bins[f, own], weight, width)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["g", "sums"])

    def cut_at(key: tuple, table: pa.Table) -> pa.Table:
        n, total, distinct = sum(np.frombuffer(s).reshape(3, -1) for s in table["sums"].to_pylist())
        best = (-1.0, 0, 0, 0.0, 0.0)
        whole = n[:widths[0]].sum(), total[:widths[0]].sum()
        for f in range(len(widths)):
            own = slice(starts[f], starts[f + 1])
            found = gain(n[own].cumsum(), total[own].cumsum(), *whole, min_leaf)
            at = int(found.argmax())
            if found[at] > best[0]:
                left = distinct[own][:at + 1].sum()
                best = (float(found[at]), f, at, left, distinct[own].sum() - left)
        return pa.table({"g": [key[0].as_py()], "mean": [int(np.rint(whole[1] / whole[0]))], **{c: [v] for c, v in zip(("gain", "f", "last", "n_left", "n_right"), best)}})

    gains, nodes = np.zeros((trees, len(widths))), np.zeros(len(depths), np.int64)
    while any(node.open for tree in tops for node in tree):
        found = train.mapInArrow(counted, "g long, sums binary").groupBy("g").applyInArrow(
            cut_at, "g long, mean long, gain double, f long, last long, n_left double, n_right double").collect()
        for r in found:
            tree = tops[r.g >> 32]
            node = tree[r.g & 0xFFFFFFFF]
            node.open = False
            if r.gain > 0 and node.depth < max(depths):
                node.cut = (r.f, r.last, len(tree), len(tree) + 1)
                tree += [Node(node.depth + 1, (*node.means, r.mean), n > task_rows) for n in (r.n_left, r.n_right)]
                gains[r.g >> 32, r.f] += r.gain
                nodes += np.array([d >= node.depth for d in depths])

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, label, bins, trains, scored = binned(batch)
            for t, tree in enumerate(tops):
                n = np.where(trains, draws(ids, t, seed), 0).astype(np.uint8)
                at = np.where((n > 0) | scored, leaves(tree, bins), -1)
                groups = [(k, np.flatnonzero(at == k)) for k, node in enumerate(tree) if not node.cut]
                groups = [(k, own) for k, own in groups if len(own)]
                packed = [[np.ascontiguousarray(x).tobytes() for x in (ids[own], label[own], n[own], scored[own], bins[:, own])] for _, own in groups]
                yield pa.RecordBatch.from_arrays([pa.array([t << 32 | k for k, _ in groups], pa.int64()), *[pa.array(c, pa.binary()) for c in zip(*packed)]] if packed
                                                 else [pa.array([], pa.int64()), *[pa.array([], pa.binary())] * 5], ["g", "ids", "labels", "n", "scored", "bins"])

    def grown(key: tuple, table: pa.Table) -> pa.Table:
        read = lambda name, kind: [np.frombuffer(x, kind) for x in table[name].to_pylist()]
        ids, label, n, scored = (np.concatenate(read(*c)) for c in (("ids", np.int64), ("labels", float), ("n", np.uint8), ("scored", bool)))
        bins = np.concatenate([b.reshape(len(widths), -1) for b in read("bins", np.uint8)], axis=1)
        g, drawn = key[0].as_py(), n > 0
        if not drawn.any():    # of very few rows a sample may be empty; such a tree has no say
            return pa.table({"id": [None], "tree": [g >> 32], "amounts": [[0] * len(depths)], "gains": [[0.0] * len(widths)]}, kinds)
        means, counts, own = grow(bins[:, drawn], n[drawn].astype(float), n[drawn] * label[drawn], bins[:, scored], widths,
                                  tops[g >> 32][g & 0xFFFFFFFF], depths, min_leaf)
        values = pa.ListArray.from_arrays(np.arange(0, means.size + len(depths) + 1, len(depths), dtype=np.int32), pa.array(np.append(means.T.ravel(), counts)))
        return pa.table({"id": pa.concat_arrays([pa.array(ids[scored]), pa.array([None], pa.int64())]), "tree": pa.array(np.full(len(values), g >> 32)),
                         "amounts": values, "gains": pa.array([None] * (len(values) - 1) + [own.tolist()], pa.list_(pa.float64()))}, kinds)

    kinds = pa.schema([("id", pa.int64()), ("tree", pa.int64()), ("amounts", pa.list_(pa.int64())), ("gains", pa.list_(pa.float64()))])
    groups = sum(not node.cut for tree in tops for node in tree)
    schema, path = "id long, tree long, amounts array<long>, gains array<double>", scratch_path(spark, "forest")
    # Hashed over twice as many parts, few groups meet in one task.
    (rows.repartition(math.ceil(size / DEALT_ROWS), "id").mapInArrow(dealt, "g long, ids binary, labels binary, n binary, scored binary, bins binary")
     .repartition(2 * groups, "g").groupBy("g").applyInArrow(grown, schema).write.parquet(path))
    out = spark.read.schema(schema).parquet(path)
    for r in out.where("gains IS NOT NULL").select("tree", "amounts", "gains").collect():
        gains[r.tree] += r.gains
        nodes += r.amounts
    per_tree = gains / np.maximum(gains.sum(1, keepdims=True), 1e-300)
    importances = per_tree.sum(0) / max(per_tree.sum(), 1e-300)
    mean = lambda i: F.sum(F.col("amounts")[i]) / F.count(F.lit(1)) * F.lit(unit) + F.lit(low)
    predictions = out.where("gains IS NULL").groupBy("id").agg(F.array(*[
        F.least(F.greatest(mean(i), F.lit(low)), F.lit(high)) for i in range(len(depths))]).alias("predictions"))
    return Forest(predictions, dict(zip(depths, map(int, nodes))), importances)


def thresholds(values: np.ndarray) -> np.ndarray:
    """At most ``BINS - 1`` cuts halfway between neighbouring values, at even shares of the rows."""
    distinct, counts = np.unique(values, return_counts=True)
    middle = (distinct[1:] + distinct[:-1]) / 2
    if len(middle) < BINS:
        return middle
    at = np.searchsorted(np.cumsum(counts), np.arange(1, BINS) * len(values) / BINS)
    return middle[np.unique(np.minimum(at, len(middle) - 1))]
