"""Nearest neighbours by multi-index hashing.

Vectors become 64-bit codes: the signs of their principal components after a
rotation learned to lose little by taking signs. Each code is cut into
substrings of eight bits, and every block of rows is indexed by each of them. If
a code lies within ``radius`` bits of the query's, one of its substrings lies
within ``radius / 8`` bits, so probing those substrings finds every such code.
Codes within the radius are ranked by exact inner products. The radius is chosen
on a sample so that it holds nearly all true neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import stored

SAMPLE = 4_000
SUBSTRINGS = 8
ROTATION_STEPS = 30
# Share of the sample's true neighbours that the radius must hold.
WANTED = 0.985
BLOCK_ROWS = 4_096
BITS_SET = np.bitwise_count(np.arange(256, dtype=np.uint8)).astype(np.int64)


@dataclass(frozen=True)
class CodeModel:
    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Eight bytes per vector."""
        signs = (vectors - self.centre) @ self.rotation > 0
        return np.packbits(np.pad(signs, ((0, 0), (0, 8 * SUBSTRINGS - signs.shape[1]))), axis=1)


def learn(sample: np.ndarray, k: int) -> CodeModel:
    """Principal directions of ``sample`` and a rotation that alternates between
    taking signs and turning the components towards them. Vectors with fewer than
    64 components have shorter codes."""
    centre = sample.mean(0)
    _, _, axes = np.linalg.svd(sample - centre, full_matrices=False)
    axes = axes[:8 * SUBSTRINGS].T
    parts = (sample - centre) @ axes
    turn = np.linalg.qr(np.random.default_rng(5).standard_normal((axes.shape[1],) * 2))[0]
    for _ in range(ROTATION_STEPS):
        left, _, right = np.linalg.svd(np.where(parts @ turn > 0, 1.0, -1.0).T @ parts)
        turn = (left @ right).T
    model = CodeModel(centre, axes @ turn, 0)
    asked = sample[:500]
    near = asked @ sample.T
    near[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
    # As many neighbours per sampled row as make the same share of all near rows.
    top = np.argsort(-near, axis=1)[:, :max(1, min(k, len(sample) - 1))]
    codes = model.codes(sample)
    far = distances(codes[:len(asked)], codes)
    radius = int(np.quantile(np.take_along_axis(far, top, 1), WANTED, method="higher")) if len(sample) > 1 else 8 * SUBSTRINGS
    return CodeModel(centre, axes @ turn, radius)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits between every code of ``a`` and of ``b``."""
    return np.bitwise_count(a.copy().view(np.uint64) ^ b.copy().view(np.uint64).T).astype(np.int64)


def substring_index(rows: np.ndarray) -> list[list[np.ndarray]]:
    """For each substring, the positions of ``rows`` by its value."""
    return [np.split(np.argsort(part, kind="stable"), np.cumsum(np.bincount(part, minlength=256))[:-1]) for part in rows.T]


def probe(asked: np.ndarray, rows: np.ndarray, radius: int) -> np.ndarray:
    """For each asked code, which of ``rows`` lie within ``radius`` bits, found
    through the substring indexes: positions by substring value, and for each
    query the values near enough to its own."""
    reach = radius // SUBSTRINGS
    found = np.zeros((len(asked), len(rows)), bool)
    values = np.arange(256, dtype=np.uint8)
    for s, places in enumerate(substring_index(rows)):
        near = BITS_SET[asked[:, s][:, None] ^ values[None, :]] <= reach
        for value in np.unique(rows[:, s]):
            found[np.ix_(near[:, value], places[value])] = True
    q, r = np.nonzero(found)
    exact = np.bitwise_count(asked.copy().view(np.uint64).ravel()[q] ^ rows.copy().view(np.uint64).ravel()[r]) <= radius
    found[q[~exact], r[~exact]] = False
    return found


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of rows that can be compared: an id, and components
    that are all finite numbers and not all zero."""
    parts = F.col("embedding")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & (F.size(parts) > 0) & finite & F.exists(parts, lambda x: x != 0)))


def matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64)


def search(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest other rows of each query by inner product: ``query_id,
    rank, vec_id, score``, ties to the smaller id, all rows if fewer than ``k``.

    Queries meet the rows block by block: each block of rows is indexed in the
    task that holds it and returns its ``k`` best per query. A block in which a
    query finds fewer than ``k`` codes within the radius is ranked whole for that
    query, so nobody gets too few. Rows whose vectors are null, zero or not finite
    take no part, nor do vectors of another length than most have. An id that repeats
    counts once, with the smallest of its vectors."""
    once = lambda df: df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    rows, asked = stored(once(usable(vectors)), "vectors"), stored(once(usable(queries)), "queries")
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length = F.size("embedding")
    usual = rows.groupBy(length.alias("length")).count().orderBy(F.desc("count"), "length").first()
    if usual is None:
        return empty
    rows, asked = rows.where(length == usual["length"]), asked.where(length == usual["length"])
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toPandas()["embedding"]
    model = learn(np.array(sample.tolist(), np.float64), k)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                some = batch.slice(at, BLOCK_ROWS)
                ids = np.asarray(some.column(0), np.int64)
                yield pa.RecordBatch.from_pydict({"ids": [ids.tobytes()], "data": [matrix(some.column(1)).astype(np.float64).tobytes()]})

    blocks = rows.mapInArrow(pack, "ids binary, data binary")
    shares = max(1, -(-rows.count() // BLOCK_ROWS))
    # Every block of queries visits every share of the rows.
    visits = asked.mapInArrow(pack, "ids binary, data binary").select(
        F.col("ids").alias("q_ids"), F.col("data").alias("q_data"), F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"))
    placed = blocks.withColumn("share", F.pmod(F.xxhash64("ids"), F.lit(shares)).cast("int"))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q_ids, q_data, ids, data in zip(*[c.to_pylist() for c in batch.columns]):
                q_ids, ids = np.frombuffer(q_ids, np.int64), np.frombuffer(ids, np.int64)
                order = np.argsort(ids)
                ids = ids[order]
                q, x = np.frombuffer(q_data).reshape(len(q_ids), -1), np.frombuffer(data).reshape(len(ids), -1)[order]
                near = probe(model.codes(q), model.codes(x), model.radius)
                near[near.sum(1) <= k] = True
                scores = np.where(near & (q_ids[:, None] != ids[None, :]), q @ x.T, -np.inf)
                keep = min(k, len(ids))
                least = -np.partition(-scores, keep - 1, axis=1)[:, keep - 1:keep]
                a, b = np.nonzero((scores >= least) & (scores > -np.inf))
                # Of rows that tie for the last place, those with the smallest ids.
                by = np.lexsort((ids[b], -scores[a, b], a))
                a, b = a[by], b[by]
                place = np.arange(len(a)) - np.searchsorted(a, a)
                a, b = a[place < k], b[place < k]
                # Summed in one order whatever the block, so equal vectors tie.
                exact = (q[a] * x[b]).sum(1)
                yield pa.RecordBatch.from_arrays([pa.array(q_ids[a]), pa.array(ids[b]), pa.array(exact)], ["query_id", "vec_id", "score"])

    found = (visits.join(placed, "share").select("q_ids", "q_data", "ids", "data")
             .mapInArrow(best, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
