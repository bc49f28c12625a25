"""Near-duplicates by SimHash fingerprints and a generalised pigeonhole search.

The 64 fingerprint bits are grouped into parts so that correlated bits share a
part. If two fingerprints differ in at most ``max_distance`` bits and the parts'
thresholds add up to ``max_distance - parts + 1``, they differ by no more than
its threshold in at least one part (a threshold of -1 leaves a part out). Each
fingerprint picks its own thresholds by dynamic programming on the number of
fingerprints its probes would meet, so it avoids values that many share.

Four parts of 16 bits need few probes, but each value is shared by more fingerprints
the more there are, so work would grow with the square of the documents. Beyond
``MANY`` fingerprints two parts of 32 bits are used: more probes that meet hardly
anything. Both find the same links.

Fingerprints that meet under a value are compared bit by bit. Of a group of
close fingerprints only a spanning forest of links is passed on, not every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import connected
from marquee.llm.tables import address, stored, with_address, without_rows

BITS = 64
SEED = 42
# Distinct fingerprints from which on probing wider parts costs less than comparing.
MANY = 1 << 28
# Fingerprints are counted by the values of their parts; wider values are folded to this many bits.
CELL_BITS = 20
# Fingerprints under one value that a task compares at once; larger groups are
# split into blocks, and each pair of blocks is compared on its own.
BLOCK = 20_000
# Groups up to this size are compared pair by pair, all groups at once.
SMALL_GROUP = 128
# Groups up to this size pass on every link.
ALL_LINKS = 12
# Bit counts are summed in four 16-bit lanes of a word, so at most this many at a time.
LANE = 0x0001000100010001
LANE_ROWS = 65_535
# An odd number with well-spread bits, for hashing by multiplication.
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: bytes | None, shingle: int = 3) -> np.ndarray:
    """Hashes of a text's word shingles, repeats included. A to Z count as lower
    case and only ASCII white space separates words; a text with fewer words than
    ``shingle`` is one shingle, one without words has none."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < shingle:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)], np.uint64)
    rows = map(b" ".join, zip(*[words[i:] for i in range(shingle)]))
    return np.fromiter(map(xxhash.xxh64_intdigest, rows, repeat(SEED)), np.uint64, len(words) - shingle + 1)


def majority(hashes: list[np.ndarray]) -> np.ndarray:
    """One fingerprint per array: a bit is set if more than half of the hashes
    have it; an empty array gives zero."""
    sizes = np.array([len(h) for h in hashes], np.int64)
    result = np.zeros(len(hashes), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return result
    rows = np.concatenate([hashes[i] for i in full])
    ends = np.cumsum(sizes[full])
    starts = ends - sizes[full]
    # Long texts are summed in stretches that fit a lane.
    owners = np.repeat(np.arange(len(full)), -(-sizes[full] // LANE_ROWS))
    cuts = np.concatenate([np.arange(a, b, LANE_ROWS) for a, b in zip(starts, ends)])
    first = np.searchsorted(owners, np.arange(len(full)))
    for bit in range(16):
        lanes = np.add.reduceat((rows >> np.uint64(bit)) & np.uint64(LANE), cuts)
        for lane in range(4):
            count = np.add.reduceat(((lanes >> np.uint64(16 * lane)) & np.uint64(0xFFFF)).astype(np.int64), first)
            result[full] |= (2 * count > sizes[full]).astype(np.uint64) << np.uint64(bit + 16 * lane)
    return result


def fingerprints(docs: DataFrame, shingle: int = 3, addresses: bool = False) -> DataFrame:
    """``doc_id, fp`` of every whole text (null: empty), fp as a signed 64-bit integer;
    with ``addresses`` also where its row lies, as ``file, place``."""
    also = address() if addresses else []
    names = ["doc_id", "fp", "file", "place"][:2 + len(also)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                texts = pc.cast(some.column(1), pa.binary()).to_pylist()
                found = majority([shingle_hashes(t, shingle) for t in texts])
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(found.view(np.int64)), *some.columns[2:]], names)

    schema = "doc_id long, fp long" + ", file string, place long" * addresses
    return docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text", *also).mapInArrow(run, schema)


def bit_groups(joint: np.ndarray, total: int, count: int) -> list[list[int]]:
    """Bits grouped into ``count`` parts of equal width: each part starts with the
    bit most correlated with those left and takes the ones closest to it."""
    share = joint / max(total, 1)
    single = np.diag(share)
    scale = np.sqrt(np.maximum(np.outer(single * (1 - single), single * (1 - single)), 1e-12))
    tied = np.abs(share - np.outer(single, single)) / scale
    np.fill_diagonal(tied, 0)
    left, parts = list(range(BITS)), []
    while left:
        seed = left[int(np.argmax(tied[np.ix_(left, left)].sum(1)))]
        near = sorted(left, key=lambda b: (b != seed, -tied[seed, b], b))[:BITS // count]
        parts.append(sorted(near))
        left = [b for b in left if b not in near]
    return parts


def part_values(fps: np.ndarray, parts: list[list[int]]) -> np.ndarray:
    """The value of each part of each fingerprint, one row per part."""
    one = np.uint64(1)
    return np.array([sum((((fps >> np.uint64(b)) & one) << np.uint64(k)) for k, b in enumerate(part)) for part in parts], np.int64)


def cell(values: np.ndarray | int) -> np.ndarray | int:
    """Where a part's value is counted. Flipping a bit of a value always flips the same bit of its cell."""
    return values & ((1 << CELL_BITS) - 1) ^ values >> CELL_BITS


def met(counts: np.ndarray, furthest: int, width: int) -> np.ndarray:
    """Row t: per cell, about how many fingerprints lie within t bits of its values,
    which are ``width`` bits wide; exact if these fit a cell."""
    exact = np.zeros((furthest + 1, len(counts)))
    exact[0] = counts
    cells = np.arange(len(counts))
    for bit in range(width):
        flipped = exact[:, cells ^ cell(1 << bit)]
        exact[1:] = exact[1:] + flipped[:-1]
    return np.cumsum(exact, axis=0)


def allocate(cells: np.ndarray, cost: np.ndarray, max_distance: int) -> np.ndarray:
    """Thresholds per part and fingerprint that add up to ``max_distance -
    parts + 1`` at the least total ``cost[part, threshold, cell]``."""
    parts, n = cells.shape
    # State: thresholds so far plus one each, so that leaving a part out adds nothing.
    goal = max_distance + 1
    best = np.full((goal + 1, n), np.inf)
    best[0] = 0
    picks = []
    for part in range(parts):
        new, pick = np.full_like(best, np.inf), np.zeros(best.shape, np.int8)
        for use in range(goal + 1):
            price = cost[part, use - 1][cells[part]] if use else 0
            for state in range(use, goal + 1):
                total = best[state - use] + price
                better = total < new[state]
                new[state] = np.where(better, total, new[state])
                pick[state] = np.where(better, use, pick[state])
        best = new
        picks.append(pick)
    state, chosen = np.full(n, goal), np.zeros((parts, n), np.int64)
    for part in reversed(range(parts)):
        use = picks[part][state, np.arange(n)].astype(np.int64)
        chosen[part] = use - 1
        state = state - use
    return chosen


def forest(fps: np.ndarray, max_distance: int) -> tuple[list[int], list[int]]:
    """Links that connect what pairs within ``max_distance`` bits connect:
    breadth-first search, comparing each fingerprint only with those not yet
    reached, so a dense group costs little more than its size."""
    left, a, b = np.arange(len(fps)), [], []
    while len(left):
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(fps[left] ^ fps[at]) <= max_distance
            if near.any():
                found = left[near].tolist()
                left = left[~near]
                queue += found
                a += [at] * len(found)
                b += found
    return a, b


def group_links(group: np.ndarray, fps: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked fingerprints within each run of equal ``group`` values."""
    a, b = [], []
    edges = np.flatnonzero(np.diff(group)) + 1
    starts, ends = np.append(0, edges), np.append(edges, len(group))
    sizes = ends - starts
    size = np.repeat(sizes, sizes)
    for step in range(1, min(SMALL_GROUP, int(sizes.max()))):
        near = (group[step:] == group[:-step]) & (size[step:] <= SMALL_GROUP)
        near[near] = np.bitwise_count(fps[step:][near] ^ fps[:-step][near]) <= max_distance
        at = np.flatnonzero(near)
        a.append(at)
        b.append(at + step)
    a, b = [np.concatenate([np.empty(0, np.int64), *x]) for x in (a, b)]
    # Of a larger group with more links than members, links that connect it are enough.
    owner = np.searchsorted(starts, a, "right") - 1
    dense = (sizes > ALL_LINKS) & (np.bincount(owner, minlength=len(starts)) > sizes)
    a, b = [a[~dense[owner]]], [b[~dense[owner]]]
    for k in np.flatnonzero(dense | (sizes > SMALL_GROUP)):
        x, y = forest(fps[starts[k]:ends[k]], max_distance)
        a.append(np.array(x, np.int64) + starts[k])
        b.append(np.array(y, np.int64) + starts[k])
    return np.concatenate(a), np.concatenate(b)


def close_links(unique: DataFrame, max_distance: int = 3) -> DataFrame:
    """Edges ``u, v`` between the ``doc_id`` of distinct fingerprints (``fp``)
    that connect all fingerprints within ``max_distance`` bits of each other."""
    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joint, n = np.zeros((BITS, BITS), np.int64), 0
        for batch in batches:
            fps = np.asarray(batch.column(0)).view(np.uint64)
            bits = ((fps[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(np.float64)
            joint, n = joint + (bits.T @ bits).astype(np.int64), n + len(fps)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS + 1)), pa.array(np.append(joint, n))], ["k", "n"])

    sums = {r["k"]: r["n"] for r in unique.select("fp").mapInArrow(together, "k long, n long").groupBy("k").agg(F.sum("n").alias("n")).collect()}
    joint = np.array([sums.get(k, 0) for k in range(BITS * BITS)]).reshape(BITS, BITS)
    total = sums.get(BITS * BITS, 0)
    parts = bit_groups(joint, total, 4 if total < MANY else 2)
    width = len(parts[0])
    cell_bits = min(width, CELL_BITS)

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = part_values(np.asarray(batch.column(0)).view(np.uint64), parts)
            for part, row in enumerate(found):
                yield pa.RecordBatch.from_arrays([pa.array(cell(row) + (part << cell_bits))], ["key"])

    # At most one row per part and cell, whatever the number of documents.
    counted = unique.select("fp").mapInArrow(values, "key long").groupBy("key").count().toPandas()
    counts = np.zeros(len(parts) << cell_bits, np.int64)
    counts[counted["key"].to_numpy(np.int64)] = counted["count"].to_numpy(np.int64)
    counts = counts.reshape(len(parts), -1)
    probes = np.cumsum([comb(width, t) for t in range(max_distance + 1)])
    cost = np.array([met(c, max_distance, width) for c in counts]) + probes[None, :, None]
    shared = unique.sparkSession.sparkContext.broadcast((counts, cost.astype(np.float32)))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, cost = shared.value
        flips = [np.array([sum(1 << b for b in bits) for bits in combinations(range(width), t)], np.int64) for t in range(max_distance + 1)]
        for batch in batches:
            fps, ids = (np.asarray(c) for c in batch.columns)
            found = part_values(fps.view(np.uint64), parts)
            chosen = allocate(cell(found), cost, max_distance)
            keys, at, sizes = [], [], []
            for part in range(len(parts)):
                # Every fingerprint is listed under its own value and sent to the others it probes.
                for t in range(max_distance + 1):
                    who = np.arange(len(fps)) if t == 0 else np.flatnonzero(chosen[part] >= t)
                    probed = (found[part][who][:, None] ^ flips[t][None, :]).ravel()
                    size = counts[part][cell(probed)]
                    keys.append(probed[size > 0] + (part << width))
                    at.append(np.repeat(who, len(flips[t]))[size > 0])
                    sizes.append(size[size > 0])
            keys, at = np.concatenate(keys), np.concatenate(at)
            blocks = -(-np.concatenate(sizes) // BLOCK)
            own = (fps[at].view(np.uint64) * MIX >> np.uint64(40)).astype(np.int64) % blocks
            rows = np.repeat(np.arange(len(keys)), blocks)
            other = np.arange(len(rows)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            low, high = np.minimum(own[rows], other), np.maximum(own[rows], other)
            # Should two groups ever get the same number, they are only compared with each other as well.
            group = ((keys[rows].astype(np.uint64) * MIX + low.astype(np.uint64)) * MIX + high.astype(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(group), pa.array(fps[at[rows]]), pa.array(ids[at[rows]])], ["g", "fp", "doc_id"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: list[np.ndarray]) -> pa.RecordBatch:
            a, b = group_links(rows[0], rows[1].view(np.uint64), max_distance)
            return pa.RecordBatch.from_arrays([pa.array(rows[2][a]), pa.array(rows[2][b])], ["u", "v"])

        held = None
        for batch in batches:
            new = [np.asarray(c) for c in batch.columns]
            rows = new if held is None else [np.concatenate(x) for x in zip(held, new)]
            if not len(rows[0]):
                continue
            # The last group may go on in the next batch.
            cut = int(np.searchsorted(rows[0], rows[0][-1]))
            held = [c[cut:] for c in rows]
            if cut:
                yield links([c[:cut] for c in rows])
        if held is not None:
            yield links(held)

    rows = unique.select("fp", "doc_id").mapInArrow(keyed, "g long, fp long, doc_id long")
    together_by_key = rows.repartition("g").sortWithinPartitions("g")
    return together_by_key.mapInArrow(linked, "u long, v long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` per document: documents are linked if
    their fingerprints differ in at most ``max_distance`` bits, and the component
    is the smallest id reachable. Texts without words have fingerprint zero and
    are linked like any other. An empty table gives no rows."""
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    unique = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    groups = connected(close_links(unique, max_distance))
    named = unique.join(groups, unique["doc_id"] == groups["node"], "left").select(
        "fp", F.coalesce("component", "doc_id").alias("component_id"))
    return marked.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with all its columns, keeping of each component one row with the
    smallest id; rows without an id stay. Ids may repeat, so links run between
    fingerprints."""
    docs = with_address(docs)
    marked = stored(fingerprints(docs, shingle, addresses=True).select("fp", F.struct("doc_id", "file", "place").alias("row")), "fingerprints")
    unique = stored(marked.groupBy("fp").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")), "distinct-fingerprints")
    groups = connected(close_links(unique.select("fp", F.col("fp").alias("doc_id")), max_distance))
    named = unique.join(groups, unique["fp"] == groups["node"], "left").select(
        "fp", "first", "n", F.coalesce("component", "fp").alias("component"))
    stays = named.groupBy("component").agg(F.min("first").alias("stays"), F.sum("n").alias("rows")).where("rows > 1")
    copies = marked.join(named.join(stays, "component").select("fp", "stays"), "fp")
    return without_rows(docs, copies.where("row != stays").select("row.file", "row.place"))
